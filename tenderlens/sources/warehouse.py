"""Catalog tables in three layers: raw, staging and marts."""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tenderlens import folders, scratch
from tenderlens.functions.text import quoted, sql_text
from tenderlens.session import WIDE_ROW_SETTINGS, default_settings
from tenderlens.sources import parquet

AWARDS_TABLE = "TED_CONTRACTS"
LOAD_LOG_TABLE = "LOAD_LOG"


@dataclass(frozen=True)
class Table:
    """An external Parquet table in the session catalog, stored in its own folder."""

    spark: SparkSession
    namespace: str
    name: str
    folder: str

    @property
    def identifier(self) -> str:
        return quoted(self.namespace, self.name)

    def attach(self) -> bool:
        """Register the table in the catalog if it has stored data, and return whether it exists.

        Without a metastore the catalog starts empty in every session, so a table written by an
        earlier run is re-registered from its folder.
        """
        catalog = self.spark.catalog
        if catalog.tableExists(self.identifier):
            return True
        is_partitioned = bool(folders.find(self.spark, self.folder, "*=*"))
        if not is_partitioned and not folders.find(
            self.spark, self.folder, "*.parquet"
        ):
            return False
        catalog.createTable(self.identifier, path=self.folder, source="parquet")
        if is_partitioned:
            catalog.recoverPartitions(self.identifier)
        return True

    def read(self) -> DataFrame:
        self.attach()
        return self.spark.table(self.identifier)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Create or replace the table with the schema and data of ``df``."""
        writer = parquet.cluster_by_partition(df, partition_by).write.option(
            "path", self.folder
        )
        with default_settings(self.spark, WIDE_ROW_SETTINGS):
            writer.saveAsTable(
                self.identifier, "parquet", "overwrite", list(partition_by)
            )

    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name. Create the table if it does not exist."""
        if not self.attach():
            self.replace(df)
            return
        # Hadoop commits all pending files under the write's attempt ID, which defaults to 0.
        # A unique ID prevents this write from committing files left behind by a killed write.
        attempt_conf = {
            "mapreduce.job.application.attempt.id": str(uuid.uuid4().int % 2**31)
        }
        with default_settings(self.spark, attempt_conf | WIDE_ROW_SETTINGS):
            df.write.saveAsTable(self.identifier, "parquet", "append")

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        emptied: Iterable[Sequence[int]] = (),
    ) -> None:
        """Overwrite partitions via ``parquet.replace_partitions``, or create a missing table."""
        if self.attach():
            parquet.replace_partitions(df, self.folder, partition_by, emptied)
            self.spark.catalog.recoverPartitions(self.identifier)
        else:
            self.replace(df, partition_by)


@dataclass(frozen=True)
class Warehouse:
    """The raw, staging and marts namespaces, and the root folder for their tables."""

    spark: SparkSession
    root: str
    raw: str = "raw"
    staging: str = "staging"
    marts: str = "marts"

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create a warehouse in scratch space with unique namespace names."""
        suffix = uuid.uuid4().hex[:12]
        namespaces = (f"{layer}_{suffix}" for layer in ("raw", "staging", "marts"))
        return cls(spark, scratch.new_scratch_dir(spark, "warehouse"), *namespaces)

    def raw_table(self, name: str = AWARDS_TABLE) -> Table:
        return self._table(self.raw, name)

    def mart_table(self, name: str) -> Table:
        return self._table(self.marts, name)

    def create_view(self, name: str, query: str) -> str:
        """Create or replace a view in the staging layer, and return its identifier."""
        self._create_namespace(self.staging)
        view = quoted(self.staging, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        return view

    def read_view(self, name: str) -> DataFrame:
        return self.spark.table(quoted(self.staging, name))

    def _table(self, namespace: str, name: str) -> Table:
        folder = f"{self._create_namespace(namespace)}/{name.lower()}"
        return Table(self.spark, namespace, name, folder)

    def _create_namespace(self, namespace: str) -> str:
        """Create a layer's namespace if it does not exist, and return the layer's folder."""
        folder = f"{folders.qualify_path(self.spark, self.root)}/{namespace.lower()}"
        location = sql_text(folder)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)} LOCATION {location}"
        )
        return folder
