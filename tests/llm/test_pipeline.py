"""Test the five pipeline stages on a synthetic corpus with junk, repetition and duplicates."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tenderlens.llm import pieces
from tests.builders import make_df
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = range(200)
JUNK = range(200, 240)
REPETITIVE = range(240, 250)
COPIES = range(250, 350)


def write_corpus_folder(spark, data_dir, rows, labels) -> str:
    docs = corpus.with_clashing_columns(
        make_df(spark, SCHEMA, rows), ["kept", "size", "epoch"]
    )
    docs.repartition(4).write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = Random(10)
    clean = [prose(rng, rng.randint(150, 400)) for _ in CLEAN]
    junk = [prose(rng, 100).upper().replace(" ", " | ") for _ in JUNK]
    repetitive = [f"{prose(rng, 120)}\n" * 2 for _ in REPETITIVE]
    return [
        *clean,
        *junk,
        *repetitive,
        *(clean[doc_id // 2 % 2] + " " for doc_id in COPIES),
    ]


def test_applies_all_stages_and_resumes_interrupted_run(
    spark, tmp_path, texts, tokenizer
):
    rows = [
        (i, text, None, ("a", "b", None)[i % 3], len(text))
        for i, text in enumerate(texts)
    ]
    rows += [rows[5], *((None, text, None, None, None) for text in EDGE_CASE_TEXTS)]
    labels = [(i, int(i not in JUNK)) for i in range(0, len(texts), 2)]
    data_dir = write_corpus_folder(spark, tmp_path, rows, labels)
    output_dir = tmp_path / "out"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:2])
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    (output_dir / "simhash_near_dedup" / "attempt-1").mkdir(parents=True)
    encoded = corpus_pipeline.run(spark, data_dir, str(output_dir))

    completed_dirs = {
        marker.parent.parent.name: marker.parent
        for marker in output_dir.glob("*/*/_SUCCESS")
    }
    stage_dirs = [completed_dirs[name] for name, _ in corpus_pipeline.STAGES]
    assert [stage_dir.name[-1] for stage_dir in stage_dirs] == list("11211")
    stage_outputs = [spark.read.parquet(str(stage_dir)) for stage_dir in stage_dirs[:4]]
    input_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert all(df.schema == input_docs.schema for df in stage_outputs)
    assert stage_outputs[-1].subtract(input_docs).isEmpty()

    high_quality, non_repetitive, deduplicated, mixed = (
        Counter(r.doc_id for r in s.collect()) for s in stage_outputs
    )
    assert (
        set(CLEAN) <= set(high_quality)
        and not set(JUNK) & set(high_quality)
        and set(REPETITIVE) & set(high_quality)
    )
    assert set(non_repetitive) == {*CLEAN, *COPIES}
    assert deduplicated == Counter(CLEAN)
    assert set(mixed) < set(CLEAN) and set(mixed.values()) == {1, 2}
    decoded = pieces.decode(encoded, tokenizer).collect()
    assert Counter(row.doc_id for row in decoded) == mixed
    assert all(row.text == texts[row.doc_id] for row in decoded)


def test_handles_empty_corpus(spark, tmp_path):
    encoded = corpus_pipeline.run(spark, write_corpus_folder(spark, tmp_path, [], []))
    assert encoded.isEmpty() and "ids" in encoded.columns
