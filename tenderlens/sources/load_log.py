"""Append-only audit log of completed loads."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.schema import LOAD_LOG_SCHEMA
from tenderlens.sources.warehouse import LOAD_LOG_TABLE, Table, Warehouse


@dataclass(frozen=True)
class LoadLog:
    """One row per verified load. IDs increment from the current maximum, so use a single writer."""

    table: Table

    @classmethod
    def of(cls, warehouse: Warehouse) -> "LoadLog":
        return cls(warehouse.raw_table(LOAD_LOG_TABLE))

    def read(self) -> DataFrame:
        """Return all entries, or an empty DataFrame if the log does not exist yet."""
        if self.table.attach():
            return self.table.read()
        columns = (
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in LOAD_LOG_SCHEMA
        )
        return self.table.spark.range(0).select(*columns)

    def record(
        self, table_name: str, row_counts_by_source: Mapping[str, int]
    ) -> list[int]:
        """Append one entry per source in a single write, in order, and return the load IDs."""
        if not row_counts_by_source:
            return []
        (max_load_id,) = self.read().select("load_id").orderBy(
            F.desc("load_id")
        ).first() or (0,)
        load_ids = [
            max_load_id + 1 + offset for offset in range(len(row_counts_by_source))
        ]
        entries = [
            F.struct(
                F.lit(load_id),
                F.lit(table_name),
                F.lit(row_count),
                F.current_timestamp(),
                F.lit(source),
            ).cast(LOAD_LOG_SCHEMA)
            for load_id, (source, row_count) in zip(
                load_ids, row_counts_by_source.items(), strict=True
            )
        ]
        single_row_df = self.table.spark.range(1, numPartitions=1)
        self.table.append(single_row_df.select(F.inline(F.array(*entries))))
        return load_ids
