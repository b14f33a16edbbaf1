"""Vectorised text processing within a Spark task, using size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

# Intermediate arrays can use up to 40x the memory of the input text.
SLICE_BYTES = 2**20

# With documents, Spark's default 10,000-row Arrow batches need large buffers in the JVM and Python.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of whole texts, treating nulls as empty strings."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, slice_batches(batches))

    limit_batch_bytes(SparkSession.active())
    # Mark the UDF as nondeterministic so a filter on its result does not evaluate it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(sanitise_text(text))


def map_text_partitions(
    docs: DataFrame,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to the slices of each partition's ``text`` column and return its output rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(slice_batches((batch.column(0) for batch in batches), slice_bytes))

    limit_batch_bytes(docs.sparkSession)
    return docs.select(sanitise_text("text").alias("text")).mapInArrow(apply, schema)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size in bytes, unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def sanitise_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def slice_batches(
    batches: Iterable[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split each batch evenly into slices of about ``slice_bytes``, keeping each text intact."""
    for texts in filter(len, batches):
        end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        split_offsets = np.linspace(
            0, end_offsets[-1], end_offsets[-1] // slice_bytes + 2
        )[1:-1]
        boundaries = np.unique(
            [0, *np.searchsorted(end_offsets, split_offsets), len(texts)]
        )
        yield from (texts[start:stop] for start, stop in pairwise(boundaries))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and boundary offsets. Inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to well-distributed 64-bit hashes using the SplitMix64 step."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a slice of texts, in their original order."""

    vocabulary: pa.Array  # distinct words in the slice
    ids: np.ndarray  # vocabulary index of each word
    owners: np.ndarray  # index of each word's parent text in the slice
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_non_empty = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(is_non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).filter(is_non_empty)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices.to_numpy(),
            len(texts),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across slices."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.ids]

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-word ``weights`` for each text."""
        return np.bincount(self.owners, weights, self.n_texts).astype(np.float64)
