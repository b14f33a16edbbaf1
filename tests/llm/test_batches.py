"""Tests for batch slicing, word splitting and seeded sampling."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderlens.llm.batches import (
    Words,
    to_byte_buffer,
    from_byte_buffer,
    slice_batches,
)
from tenderlens.llm.frames import bounded_sample, sample_labels
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\n\t\x1c\xa0", max_size=30)))
def test_slices_preserve_texts_and_split_into_expected_words(texts):
    seen = []
    for batch in slice_batches([pa.array(texts, pa.string())], slice_bytes=20):
        assert from_byte_buffer(*to_byte_buffer(batch)).cast(pa.string()) == batch
        words = Words.of(batch)
        actual = zip(words.owners, words.vocabulary.take(words.ids).to_pylist())
        assert list(actual) == [
            (i, w) for i, t in enumerate(batch.to_pylist()) for w in split_words(t)
        ]
        seen += batch.to_pylist()
    assert seen == texts


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    dfs = (spark.range(5000, numPartitions=n) for n in (1, 7))
    first, second = (bounded_sample(df, "id", 50, 5000, seed=1).collect() for df in dfs)
    assert first == second and len(first) == 50


def test_null_and_conflicting_labels_are_ignored(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (4, None), (None, 1)]
    labels = make_df(spark, "doc_id long, toxic int", rows)
    assert_same_rows(
        sample_labels(labels, "toxic", 10, seed=0), [(1, True), (2, False)]
    )
