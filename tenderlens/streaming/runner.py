"""Shared base for streaming jobs: file source, table and checkpoint locations, and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tenderlens import folders
from tenderlens.session import WIDE_ROW_SETTINGS, default_settings
from tenderlens.sources.keyed_table import DEFAULT_PARTITIONS, KeyedTable

# State grows with the number of keys seen, so it is kept on disk instead of on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Recent commits are retained because readers may still be using them. Older ones are expired.
RETAINED_COMMITS = 10


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for jobs that stream incoming Parquet files into a table.

    The table and the checkpoint are both stored under ``folder``, so restarting a job on the same
    folder resumes it. ``partitions`` sets the partition count of notice- and row-level tables.
    """

    spark: SparkSession
    source: str
    folder: str
    files_per_batch: int = 1000
    partitions: int = DEFAULT_PARTITIONS

    @property
    def table_folder(self) -> str:
        return f"{self.folder}/table"

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the job's stream and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Poll for new files every ``interval``. If omitted, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer().option("checkpointLocation", f"{self.folder}/checkpoint")
        settings = STATE_SETTINGS | WIDE_ROW_SETTINGS
        context = self.spark.sparkContext
        if context.master.startswith("local"):
            # Each shuffle partition opens a state store, and the default 200 overload one machine.
            settings["spark.sql.shuffle.partitions"] = str(context.defaultParallelism)
        with default_settings(self.spark, settings):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available files and return the output table."""
        self.start().awaitTermination()
        return self.result()

    def arrivals(self, schema: StructType) -> DataFrame:
        """Read the source as a stream, using a glob so it can be a folder or a single file."""
        pattern = folders.escape_glob(folders.qualify_path(self.spark, self.source))
        parent, _, name = pattern.rpartition("/")
        # By default Spark skips files over a week older than the newest, which would lose late data.
        options = {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}
        reader = self.spark.readStream.schema(schema).options(**options)
        return reader.parquet(f"{parent}/{{{name}}}")


def deduplicate_stream(updates: DataFrame) -> DataFrame:
    """Deduplicate a stream on update_no, regardless of how far apart duplicates arrive.

    No watermark could safely evict a key, so the state retains every key but no other columns.
    Spark's streaming deduplication has no map-side step and would send all duplicates of a row to
    one task. Each Arrow batch is deduplicated in Python before the shuffle, so pass few columns.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["update_no"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return updates.mapInArrow(deduplicate_batches, updates.schema).dropDuplicates(
        ["update_no"]
    )


def upsert_into(table: KeyedTable) -> Callable[[DataFrame, int], None]:
    """Return an idempotent update-mode sink that commits each micro-batch under its batch ID."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_commit = table.last_commit()
        if last_commit is None or last_commit < batch_id:
            table.upsert(batch_df, batch_id)
            table.expire(batch_id - RETAINED_COMMITS)
        else:
            # A replayed batch must still be computed, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()

    return upsert_batch
