"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tenderlens import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if unset.

    If none is configured, local sessions fall back to a temporary directory and others raise.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tenderlens-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique directory on shared storage for the lifetime of the application."""
    path = f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    folders.create_temp_folder(spark, path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint and truncate the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, at a higher write cost than :func:`checkpoint`.

    Parquet enables column pruning and gives the planner accurate size statistics. A regular
    checkpoint keeps the estimated size, which compounds with every join in a loop.
    """
    spark = rows.sparkSession
    path = f"{new_scratch_dir(spark, 'rows')}/data"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
