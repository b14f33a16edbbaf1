"""Helpers for writing and reading Parquet output folders."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenderlens import folders
from tenderlens.session import WIDE_ROW_SETTINGS, default_settings


@dataclass(frozen=True)
class WriteResult:
    """Location, schema, row count and size of a written dataset."""

    folder: str
    schema: StructType
    rows: int
    bytes: int

    def read(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.folder, self.schema)

    def __str__(self) -> str:
        shape = f"{self.rows:,} rows and {len(self.schema)} columns"
        return f"{shape} ({self.bytes:,} bytes) in {self.folder}"


def read_parquet(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read a folder. A ``schema`` skips the inference job and restores partition column order."""
    if schema is None:
        return spark.read.parquet(folder)
    return spark.read.schema(schema).parquet(folder).to(schema.toNullable())


def write_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> WriteResult:
    """Create or overwrite a Parquet folder and return statistics for the written data."""
    spark = df.sparkSession
    with default_settings(spark, WIDE_ROW_SETTINGS):
        cluster_by_partition(df, partition_by).write.parquet(
            folder, "overwrite", list(partition_by)
        )
    row_count = count_stored(read_parquet(spark, folder, df.schema))
    return WriteResult(
        folder, df.schema, row_count, folders.size_in_bytes(spark, folder)
    )


def count_stored(df: DataFrame) -> int:
    """Count the rows of a scan in one stage, without the shuffle that ``count`` adds."""
    return df.select()._jdf.queryExecution().toRdd().count()


def cluster_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by partition columns to avoid small files. Large partitions span several tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def replace_partitions(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    emptied: Iterable[Sequence[int]] = (),
) -> None:
    """Overwrite the partitions present in ``df``, leaving the others unchanged.

    Dynamic partition overwrite skips partitions that no longer have any rows. List those in
    ``emptied`` to truncate them.
    """
    writer = cluster_by_partition(df, partition_by).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(folder, "overwrite", list(partition_by))
    truncate_partitions(df, folder, partition_by, emptied)


def truncate_partitions(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    emptied: Iterable[Sequence[int]],
) -> None:
    """Overwrite each existing partition in ``emptied`` with a zero-row Parquet file."""
    empty_df = df.drop(*partition_by).limit(0)
    for values in emptied:
        path_segments = (
            f"{name}={value:d}"
            for name, value in zip(partition_by, values, strict=True)
        )
        partition_path = "/".join([folder, *path_segments])
        if folders.exists(df.sparkSession, partition_path):
            empty_df.write.parquet(partition_path, "overwrite")
