"""Tests for KeyedTable upserts, NoticeTable merges and incremental mart refreshes."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tenderlens import folders
from tenderlens.jobs import incremental
from tenderlens.jobs.merge import NoticeTable
from tenderlens.plans import deliveries, marts, staging
from tenderlens.sources.keyed_table import KEYS_PER_RANGE, KeyedTable
from tests.builders import award, awards, make_df, update, updates
from tests.comparison import assert_same_rows


def stop(*_):
    raise InterruptedError


def test_keyed_table_supports_time_travel_to_every_commit(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_pending_commits=3)
    state, states = {}, []
    for changes in [
        dict.fromkeys(range(2000), 0),
        {1: 1, None: 1},
        {1: 2},
        {None: 3},
        {-1: 4},
    ]:
        table.upsert(make_df(spark, "key int, value int", changes.items()).coalesce(1))
        states.append(state := state | changes)
    for commit, expected in enumerate(states):
        assert_same_rows(table.read(as_of=commit), expected.items())
    superseded = [path.removeprefix(f"{tmp_path}/") for path in table.superseded()]
    assert superseded == ["snapshots/0", "changes/1", "changes/2", "changes/3"]
    with pytest.raises(ValueError, match="already at commit 4"):
        table.upsert(table.read(), commit=4)


def test_storage_stays_bounded_over_many_commits(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], partitions=2, max_pending_commits=2
    )
    state, file_counts = {}, []
    for commit in range(12):
        changes = {(commit + offset) % 4 * KEYS_PER_RANGE: commit for offset in (0, 1)}
        table.upsert(make_df(spark, "key int, value int", changes.items()))
        table.expire(commit - 1)
        previous_state, state = state, state | changes
        file_counts.append(len(list(tmp_path.rglob("*.parquet"))))
    assert max(file_counts) <= 8
    assert_same_rows(table.read(), state.items())
    assert_same_rows(table.read(as_of=10), previous_state.items())
    with pytest.raises(FileNotFoundError, match="expired"):
        table.read(as_of=3)


def test_expire_preserves_superseded_files_from_previous_runs(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "a"), ["key"], max_pending_commits=1)
    for value in (0, 1):
        table.upsert(make_df(spark, "key int, value int", [(1, value)]))
    preexisting = KeyedTable(
        spark, str(shutil.copytree(tmp_path / "a", tmp_path / "b")), ["key"]
    )
    for keyed_table in (table, preexisting):
        keyed_table.expire(1)
    assert (len(table.superseded()), len(preexisting.superseded())) == (0, 2)


def test_merging_one_notice_reads_and_writes_only_its_partition(spark, tmp_path):
    notices = NoticeTable(spark, str(tmp_path))
    raw_df = awards(spark, *(award(n * KEYS_PER_RANGE) for n in range(40)))
    notices.create_if_absent(staging.notices(raw_df))
    files = sorted(tmp_path.rglob("*.parquet"))
    (target_file,) = (
        p for p in files if 0 in pq.ParquetFile(p).read()["notice_id"].to_pylist()
    )
    assert len(files) == 8
    for path in set(files) - {target_file}:
        path.write_bytes(b"spoilt for the test, so that reading it would fail")

    notices.merge(updates(spark, update(1, 1, 0, win_name="Beta")))
    changes = notices.changes(0, 1).select("vendor_name", "sign")
    assert_same_rows(changes, [("Alpha", -1), ("Beta", 1)])
    new_files = set(tmp_path.rglob("*.parquet")) - set(files)
    assert {path.parent.name for path in new_files} == {target_file.parent.name}


def test_interrupted_merge_is_not_visible_until_retried(spark, tmp_path, monkeypatch):
    notices = NoticeTable(spark, str(tmp_path))
    notices.create_if_absent(
        staging.notices(awards(spark, award(1), award(2), award(None)))
    )
    updates_df = updates(
        spark, update(1, 1, 1, cancelled=1), update(2, 1, 3), update(3, 1, None)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "touch", stop)
        notices.merge(updates_df)
    assert_same_rows(
        notices.read().select("notice_id", "batch_no"), [(1, 0), (2, 0), (None, 0)]
    )
    notices.merge(updates_df)
    assert_same_rows(
        notices.read().select("notice_id", "batch_no"), [(2, 0), (3, 1), (None, 0)]
    )


def test_mart_refresh_rewrites_only_affected_months(
    spark, warehouse, tmp_path, monkeypatch
):
    notices = NoticeTable(spark, str(tmp_path))
    mart = warehouse.mart_table("monthly")
    months = {1: 1, 2: 2, 3: 3, 4: 3, 5: 4}
    raw_df = awards(
        spark, *(award(n, dt_award=f"1/{month}/20") for n, month in months.items())
    )
    notices.create_if_absent(staging.notices(raw_df))
    assert incremental.refresh_monthly_mart(notices, mart) is None

    def list_january_files():
        return (
            mart.read().filter("award_month = 1").select(F.input_file_name()).collect()
        )

    original_files = list_january_files()
    notices.merge(
        updates(spark, update(1, 1, 2, dt_award="1/5/20"), update(2, 1, 5, cancelled=1))
    )
    notices.merge(
        updates(spark, update(3, 2, 3, dt_award="1/3/20", value_euro_fin_2=7.0))
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "touch", stop)
        incremental.refresh_monthly_mart(notices, mart)

    assert incremental.refresh_monthly_mart(notices, mart) == {
        (2020, n) for n in (2, 3, 4, 5)
    }
    assert incremental.refresh_monthly_mart(notices, mart) == set()
    rebuilt_df = marts.MONTHLY_TRENDS.build(
        staging.ENRICHED_NOTICES.apply(notices.read())
    )
    assert_same_rows(incremental.read_monthly_mart(mart), rebuilt_df)
    assert_same_rows(mart.read().select("award_month"), [(1,), (3,), (5,)])
    assert list_january_files() == original_files


def test_notice_history_supports_point_in_time_queries(spark):
    rows = [
        update(1, 1, 1),
        update(2, 2, 1, cancelled=1),
        update(3, 4, 1, win_name="Beta"),
    ]
    notices = staging.notices(awards(spark, award(1)))
    history = deliveries.notice_history(notices, updates(spark, *rows))
    assert_same_rows(
        history.select("from_batch", "to_batch"), [(0, 2), (2, 4), (4, None)]
    )
    snapshots = [
        deliveries.notices_as_of(history, batch_no).collect() for batch_no in (1, 2, 4)
    ]
    assert [[r.vendor_name for r in snapshot] for snapshot in snapshots] == [
        ["Alpha"],
        [],
        ["Beta"],
    ]


def test_restated_totals_include_no_op_batches_and_empty_years(spark):
    notices = staging.notices(awards(spark, award(1), award(2, dt_award="1/1/21")))
    updates_df = updates(
        spark, update(1, 1, 1), update(2, 2, 2, cancelled=1), update(3, 5, None)
    )
    result = deliveries.restated_totals(
        deliveries.notice_history(notices, updates_df), updates_df
    )
    rows_2020 = [(batch_no, 2020, 1, 1000.0) for batch_no in (0, 1, 2, 5)]
    rows_2021 = [
        (0, 2021, 1, 1000.0),
        (1, 2021, 1, 1000.0),
        (2, 2021, 0, 0.0),
        (5, 2021, 0, 0.0),
    ]
    assert_same_rows(result, rows_2020 + rows_2021)
