"""Text quality filters based on repetition within a document.

Metrics are computed per row, so no shuffle is required.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.batches import (
    Words,
    to_byte_buffer,
    splitmix64,
    make_struct_array,
    text_udf,
)
from tenderlens.llm.frames import WORD_PATTERN, unused_column_name

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Maximum fraction of a text's characters in duplicate n-grams, keyed by n (Rae et al., 2021).
NGRAM_COVERAGE_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_ROLLING_BASE = np.uint64(0x9E3779B185EBCA87)
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the base rules (word count, repeated words) and for duplicate coverage."""

    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_line_coverage: float = 0.20
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=NGRAM_COVERAGE_LIMITS.copy
    )


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and quality flags computed over each row's full ``text``.

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in words.
    - ``n_symbols``: number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words in repeated 5-grams, including the first occurrence.
    - ``dup_line_coverage`` and ``dup_<n>gram_coverage``: fraction of ``word_chars`` in lines or
      n-grams that duplicate an earlier one. Characters in overlapping n-grams are counted once.
    - ``base_failed``: true if the text has too few words or too many repeated words.
    - ``kept``: true if the text passes every rule.

    Existing columns with these names are overwritten. Rows are evaluated independently, including
    duplicates. Null or blank text scores zero on every metric and fails the minimum word count.
    Empty input returns an empty DataFrame.
    """
    lengths = sorted(rules.max_ngram_coverage)
    limits = {"dup_line_coverage": rules.max_line_coverage}
    limits |= {_coverage_column_name(n): rules.max_ngram_coverage[n] for n in lengths}
    schema = ", ".join(
        [*(f"{name} long" for name in _COUNT_COLUMNS), *(f"{c} double" for c in limits)]
    )
    temp_col = unused_column_name(docs)
    metrics_df = docs.withColumn(
        temp_col,
        text_udf(partial(_compute_repetition_metrics, lengths=lengths), schema, "text"),
    )

    counts, coverages = (
        {name: F.col(temp_col)[name] for name in names}
        for names in (_COUNT_COLUMNS, limits)
    )
    is_repetitive = (
        100 * counts["n_repeat_words"]
        > rules.max_repeat_word_percent * counts["n_words"]
    )
    base_failed = (counts["n_words"] < rules.min_words) | is_repetitive
    exceeds_coverage_limit = reduce(
        or_, (coverages[name] > limit for name, limit in limits.items())
    )
    quality_flags = {
        "base_failed": base_failed,
        "kept": ~(base_failed | exceeds_coverage_limit),
    }
    return metrics_df.withColumns(counts | quality_flags | coverages).drop(temp_col)


def _coverage_column_name(n: int) -> str:
    return f"dup_{n}gram_coverage"


def _compute_repetition_metrics(
    texts: pa.Array, lengths: Sequence[int]
) -> pa.StructArray:
    words = Words.of(texts)
    word_lengths = words.lengths()
    word_chars = words.totals(word_lengths)
    n_dup_lines, dup_line_chars = _count_duplicate_lines(texts)
    duplicate_ngrams = dict(
        _find_duplicate_ngrams(words, sorted({REPEAT_WINDOW, *lengths}))
    )

    def compute_coverage(n: int) -> np.ndarray:
        starts, is_first = duplicate_ngrams[n]
        covered_indices = _covered_words(starts[~is_first], n)
        return np.bincount(
            words.owners[covered_indices], word_lengths[covered_indices], len(texts)
        ) / word_chars.clip(1)

    repeated_word_indices = _covered_words(
        duplicate_ngrams[REPEAT_WINDOW][0], REPEAT_WINDOW
    )
    return make_struct_array(
        n_words=words.counts(),
        word_chars=word_chars.astype(np.int64),
        n_symbols=_count_symbols(texts),
        n_dup_lines=n_dup_lines,
        n_repeat_words=np.bincount(
            words.owners[repeated_word_indices], minlength=len(texts)
        ),
        dup_line_coverage=dup_line_chars / word_chars.clip(1),
        **{_coverage_column_name(n): compute_coverage(n) for n in lengths},
    )


def _find_duplicate_ngrams(
    words: Words, lengths: Sequence[int]
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield ``(n, (start indices, first-occurrence mask))`` for n-grams repeated within a text.

    A polynomial rolling hash is extended one word at a time as n grows. It is seeded with the text
    index, so the whole batch needs only one sort per length. A repeated n-gram must have a
    repeated prefix, so most candidates are pruned at the shortest length.
    """
    word_hashes = splitmix64(words.ids)
    remaining_words = np.cumsum(words.counts())[words.owners] - np.arange(
        len(word_hashes)
    )
    starts = np.flatnonzero(remaining_words >= lengths[0])
    hashes = splitmix64(~words.owners[starts])
    hashed_length = 0
    for n in lengths:
        in_bounds = remaining_words[starts] >= n
        starts = starts[in_bounds]
        hashes = hashes[in_bounds]
        for offset in range(hashed_length, n):
            hashes = hashes * _ROLLING_BASE + word_hashes[starts + offset]
        hashed_length = n

        sorted_hashes = np.sort(hashes)
        duplicate_hashes = pa.array(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
        is_repeated = pc.is_in(pa.array(hashes), duplicate_hashes).to_numpy(
            zero_copy_only=False
        )
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, (starts, _is_first_occurrence(hashes))


def _is_first_occurrence(keys: np.ndarray) -> np.ndarray:
    is_first = np.zeros(len(keys), bool)
    is_first[np.unique(keys, return_index=True)[1]] = True
    return is_first


def _covered_words(starts: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the words covered by the n-grams beginning at ``starts``."""
    is_covered = np.zeros(starts.max(initial=0) + n, bool)
    for offset in range(n):
        is_covered[starts + offset] = True
    return np.flatnonzero(is_covered)


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's duplicate lines and the code points in those lines' words."""
    lines_by_text = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines_by_text.flatten(), WORD_PATTERN)
    lines = lines_by_text.flatten().filter(has_word)
    text_indices = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()
    is_duplicate = ~_is_first_occurrence(
        text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    )
    words = Words.of(lines.filter(is_duplicate))
    dup_line_chars = np.bincount(
        text_indices[is_duplicate], words.totals(words.lengths()), len(texts)
    )
    return np.bincount(text_indices[is_duplicate], minlength=len(texts)), dup_line_chars


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets))
