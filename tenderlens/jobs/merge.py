"""The persisted notice table, updated by merging deliveries into it."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.plans import deliveries
from tenderlens.plans.staging import ENRICHED_NOTICES, NOTICES
from tenderlens.scratch import checkpoint
from tenderlens.sources.keyed_table import DEFAULT_PARTITIONS, KeyedTable

logger = logging.getLogger(__name__)


class NoticeTable:
    """Table holding the current version of every notice.

    Withdrawn notices are kept as tombstones, hidden from readers, so a late-arriving older
    delivery cannot restore them. A merge reads only the partitions containing its notices, so set
    ``partitions`` to about one per gigabyte for a new table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partitions: int = DEFAULT_PARTITIONS
    ):
        month_columns = ("award_year", "award_month")
        self._versions = KeyedTable(
            spark, folder, ["notice_id"], partitions, month_columns
        )

    def last_commit(self) -> int | None:
        return self._versions.last_commit()

    def create_if_absent(self, notices: DataFrame) -> None:
        """Initialise the table from the original export's notices if it has no commits."""
        if self.last_commit() is None:
            self._versions.upsert(deliveries.get_export_versions(notices))

    def merge(self, updates: DataFrame) -> None:
        """Upsert and soft-delete notices in one atomic commit.

        Only versions that take precedence over the stored one are written, so the merge is
        idempotent and deliveries may be merged in any order or in parts.
        """
        incoming = deliveries.get_latest_versions(updates)
        if self.last_commit() is not None:
            incoming = checkpoint(self._newer_than_stored(checkpoint(incoming)))
            if incoming.isEmpty():
                return
        commit = self._versions.upsert(incoming)
        logger.info(
            "Merged deliveries into %s as commit %d", self._versions.folder, commit
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the active notices, each with the batch_no of its version."""
        return _filter_active_notices(self._versions.read(as_of))

    def changes(self, after: int, through: int) -> DataFrame:
        """Return the change feed for the commit range (after, through] as enriched notices.

        ``sign`` is -1 for a removed version and 1 for an added version.
        """
        new = self._versions.changes(after, through)
        old = self._versions.look_up(new, as_of=after)
        removed = _filter_active_notices(old).withColumn("sign", F.lit(-1))
        added = _filter_active_notices(new).withColumn("sign", F.lit(1))
        return ENRICHED_NOTICES.apply(removed.unionByName(added))

    def expire(self, oldest_retained_commit: int) -> None:
        """Delete data written by this run that the retained commits no longer need."""
        self._versions.expire(oldest_retained_commit)

    def _newer_than_stored(self, incoming: DataFrame) -> DataFrame:
        stored = self._versions.look_up(incoming)
        stored_precedence = stored.select(
            "notice_id", deliveries.version_precedence().alias("to_beat")
        )
        is_newer = F.col("to_beat").isNull() | (
            deliveries.version_precedence() < F.col("to_beat")
        )
        return (
            incoming.join(stored_precedence, "notice_id", "left")
            .filter(is_newer)
            .drop("to_beat")
        )


def _filter_active_notices(versions: DataFrame) -> DataFrame:
    return versions.filter(~F.col("is_withdrawn")).select(*NOTICES.columns, "batch_no")
