"""Shuffle per-token numbers as packed arrays, which is several times cheaper than individual rows.

Each task hash-partitions its records into buckets and emits one packet per bucket: a row with a
binary value per column. The bucket count scales with the data so each bucket fits in task memory.
"""

import struct
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens import folders
from tenderlens.llm.batches import to_byte_buffer, from_byte_buffer
from tenderlens.scratch import new_scratch_dir
from tenderlens.session import default_settings

RECORDS_PER_BUCKET = 2**19

# Target records per wave. Once the maximum wave count is reached, waves grow beyond this size.
RECORDS_PER_WAVE = 2**23

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Compressed array header: bytes per integer, then element count.
_HEADER_FORMAT = "<BQ"


@dataclass(frozen=True)
class Wave:
    """A partition of the key space. Waves are shuffled one at a time to limit disk usage."""

    number: int
    n_waves: int

    @classmethod
    def plan(cls, records: int, max_waves: int) -> list["Wave"]:
        n_waves = min(max_waves, 1 + records // RECORDS_PER_WAVE)
        return [cls(number, n_waves) for number in range(n_waves)]

    def has(self, keys: np.ndarray) -> np.ndarray:
        return keys % self.n_waves == self.number

    def has_column(self, keys: Column | str) -> Column:
        return F.pmod(keys, F.lit(self.n_waves)) == self.number


def choose_bucket_count(spark: SparkSession, records: int) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, records // RECORDS_PER_BUCKET)


def choose_replication_factor(records_per_bucket: int) -> int:
    """Return how many replicas to split a bucket's records across so each fits in one task."""
    return 1 + records_per_bucket // (2 * RECORDS_PER_BUCKET)


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (
        keys - keys // n_buckets * n_buckets
    )  # NumPy vectorises division, but not ``%``


def packing_order(buckets: np.ndarray) -> np.ndarray:
    """Return record indices in the order that :func:`pack` emits them."""
    return np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )


def pack(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one packet per non-empty ``bucket``."""
    order = packing_order(buckets)
    sizes = np.bincount(buckets.astype(np.int64, copy=False))
    nonempty_buckets = np.flatnonzero(sizes)
    offsets = np.append(0, np.cumsum(sizes[nonempty_buckets]))
    packed = {
        name: to_packet_column(values.take(order), offsets)
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": nonempty_buckets, **packed})


def to_packet_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary packet column by slicing ``values`` between consecutive offsets."""
    return from_byte_buffer(values.view(np.uint8), offsets * values.itemsize).cast(
        pa.binary()
    )


def packet_schema(*columns: str) -> str:
    return ", ".join(["bucket long", *(f"{column} binary" for column in columns)])


def unpack(
    packets: pa.Table | pa.RecordBatch, column: str, dtype: type = np.int64
) -> np.ndarray:
    """Unpack one column from all packets into a flat array."""
    prime_allocator()
    return to_byte_buffer(pa.table(packets)[column].combine_chunks())[0].view(dtype)


def compress(values: np.ndarray) -> bytes:
    """Compress integers with zstd, first splitting them into byte planes to group similar bytes."""
    max_value = int(values.max(initial=1)) if values.min(initial=0) >= 0 else 2**64 - 1
    values, width = (
        values.astype(np.min_scalar_type(max_value)),
        (max_value.bit_length() + 7) // 8,
    )
    planes = np.concatenate(
        [(values >> 8 * byte).astype(np.uint8) for byte in range(width)]
    )
    return struct.pack(_HEADER_FORMAT, width, len(values)) + pa.compress(
        planes, "zstd", asbytes=True
    )


def decompress(data: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress` into 64-bit integers."""
    prime_allocator()
    width, size = struct.unpack_from(_HEADER_FORMAT, data)
    planes = pa.decompress(
        memoryview(data)[struct.calcsize(_HEADER_FORMAT) :], width * size, "zstd"
    )
    values = np.zeros(size, np.min_scalar_type(256**width - 1))
    for plane in np.frombuffer(planes, np.uint8).reshape(width, size)[::-1]:
        values <<= 8
        values |= plane
    return values.astype(np.int64)


def prime_allocator() -> None:
    """Allocate and free a large block so workers avoid page faults on every temporary array.

    The C allocator only retains freed blocks up to the largest size seen so far, capped at 32 MB.
    """
    np.empty(31 * 2**20, np.uint8)


def store(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Materialise ``rows`` in a new Parquet directory and immediately clean up the shuffle files."""
    spark = rows.sparkSession
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def stored_meanwhile(
    rows: DataFrame, compression: str | None = None
) -> Iterator[DataFrame]:
    """Materialise ``rows`` in a dedicated scratch directory that is deleted on context exit."""
    scratch_dir = new_scratch_dir(rows.sparkSession, "rows")
    try:
        yield store(rows, f"{scratch_dir}/data", compression)
    finally:
        folders.remove(rows.sparkSession, scratch_dir)
