"""Tests for scratch directories and temporary session configuration."""

import pytest
from pyspark import SparkContext
from pyspark.sql.conf import RuntimeConfig

from tenderlens import folders, scratch
from tenderlens.session import MAX_BROADCAST_BYTES, default_settings, get_size_limit


def test_unique_scratch_dirs_are_created_under_configured_root(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(RuntimeConfig, "get", lambda *_: str(tmp_path))
    first = scratch.new_scratch_dir(spark, "trial")
    second = scratch.new_scratch_dir(spark, "trial")
    assert {first, second} <= {
        str(path) for path in tmp_path.iterdir()
    } and first != second


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(RuntimeConfig, "get", lambda *_: None)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(spark)


def test_create_temp_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        folders.create_temp_folder(spark, str(tmp_path))


def test_default_settings_preserve_existing_values_and_revert_on_exit(spark):
    original_limit = get_size_limit(spark, MAX_BROADCAST_BYTES)
    with default_settings(spark, {MAX_BROADCAST_BYTES: "1"}):
        with default_settings(spark, {MAX_BROADCAST_BYTES: "2"}):
            assert get_size_limit(spark, MAX_BROADCAST_BYTES) == 1
        assert get_size_limit(spark, MAX_BROADCAST_BYTES) == 1
    assert get_size_limit(spark, MAX_BROADCAST_BYTES) == original_limit
