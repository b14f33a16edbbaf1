"""Tests for the output of the clean and load jobs, including failure recovery and reruns."""

import pytest

from tenderlens.jobs import clean, gate, load
from tenderlens.plans import cleaning
from tenderlens.quality import checks
from tenderlens.sources import datasets, encoding
from tenderlens.sources.load_log import LoadLog
from tenderlens.sources.warehouse import Table
from tests.builders import award, awards, make_df, update, updates
from tests.comparison import assert_same_rows


def test_validation_failure_preserves_previous_output(spark, tmp_path):
    output = str(tmp_path / "new" / "cleaned")
    valid_df = awards(
        spark, award(1), award(2, year=None), award(3, year=2017, cancelled=1)
    )
    report = clean.clean_rows(valid_df, output)
    assert (report.rows_read, report.rows_removed, len(report.output.schema)) == (
        3,
        1,
        41,
    )
    assert report.output.bytes > 0

    with pytest.raises(checks.ValidationError, match="year_range"):
        clean.clean_rows(awards(spark, award(4, year=2017)), output)
    with pytest.raises(checks.ValidationError, match="top_type"):
        clean.clean_rows(valid_df.drop("top_type"), output)
    assert_same_rows(spark.read.parquet(output).select("id_notice_can"), [(1,), (2,)])


def test_cleaning_accepts_uppercase_names_and_missing_sparse_columns(spark):
    raw_df = awards(spark, award(1), award(1))
    uppercase_df = raw_df.toDF(*map(str.upper, raw_df.columns)).drop("EU_INST_CODE")
    expected_df = cleaning.clean_awards(raw_df)
    assert cleaning.clean_awards(uppercase_df).columns == expected_df.columns
    assert_same_rows(cleaning.clean_awards(uppercase_df), expected_df)


def test_recalibration_writes_rows_and_calibration_rules(spark, tmp_path):
    raw_df = awards(
        spark, *(award(None, value_euro_fin_2=100.0 * n) for n in range(1, 102))
    )
    clean.clean_recalibrated(raw_df, str(tmp_path))
    rules = spark.read.json(str(tmp_path / clean.CALIBRATION_FOLDER)).first()
    output_df = spark.read.parquet(str(tmp_path))
    assert (
        rules.value_cap
        == output_df.groupBy().max("value_euro_fin_2").first()[0]
        == 10_000
    )
    assert {"cae_town", "id_notice_can"} <= set(rules.dropped_columns.split(","))
    assert not set(rules.dropped_columns.split(",")) & set(output_df.columns)


def test_export_encoding_round_trips(spark, odd_dir):
    cleaned_df = cleaning.clean_awards(datasets.award_rows(spark, odd_dir))
    decoded_df = encoding.decode_export(
        encoding.encode_for_export(cleaned_df), cleaned_df.schema
    )
    assert decoded_df.dtypes == cleaned_df.dtypes
    assert_same_rows(decoded_df, cleaned_df)


def test_each_check_counts_its_violations(spark):
    values = [(2017, -1.0), (None, 0.0), (2024, None)]
    df = make_df(spark, "year int, value_euro_fin_2 double", values)
    rules = [*checks.cleaning_checks(), checks.row_count(3), checks.row_count(5)]
    report = checks.run_checks(df, rules).select("violations", "status").collect()
    assert report == [(2, "fail"), (1, "fail"), (0, "pass"), (2, "fail")]


def test_source_checks_raise_only_on_errors_in_strict_mode(spark, warehouse):
    table = warehouse.raw_table()
    table.replace(awards(spark, award(1, top_type=None)))
    assert load.check_sources(table, strict=True)[-1].status == "warn"

    table.replace(awards(spark, award(None)))
    assert load.check_sources(table)[0].status == "fail"
    with pytest.raises(checks.ValidationError, match="id_notice_can"):
        load.check_sources(table, strict=True)


def test_load_overwrites_table_and_is_logged_only_if_complete(
    spark, warehouse, tmp_path, monkeypatch
):
    awards(spark, award(1), award(1)).write.parquet(
        cleaned_path := str(tmp_path / "cleaned")
    )
    table = warehouse.raw_table()
    log = LoadLog.of(warehouse)
    assert [load.load_awards(cleaned_path, table, log).load_id for _ in range(2)] == [
        1,
        2,
    ]
    assert table.read().filter("load_timestamp IS NOT NULL").count() == 2

    original_replace = Table.replace
    monkeypatch.setattr(
        Table, "replace", lambda self, df: original_replace(self, df.limit(1))
    )
    with pytest.raises(checks.ValidationError, match="1 rows instead of 2"):
        load.load_awards(cleaned_path, table, log)
    assert log.read().filter("loaded_at IS NOT NULL").count() == 2


def test_append_matches_columns_by_name_and_verifies_row_count(
    spark, warehouse, monkeypatch
):
    table = warehouse.raw_table()
    table.replace(make_df(spark, "a int, b int", [(1, 2)]))
    new_df = make_df(spark, "b int, a int", [(4, 3), (4, 3)])
    assert load.append_rows(new_df, table) == 2
    assert_same_rows(table.read(), [(1, 2), (3, 4), (3, 4)])

    monkeypatch.setattr(Table, "append", lambda self, df: None)
    with pytest.raises(checks.ValidationError):
        load.append_rows(new_df, table)


def test_append_ignores_uncommitted_files_from_killed_job(spark, warehouse):
    table = warehouse.raw_table()
    table.replace(make_df(spark, "a int", [(1,)]))
    # Task output is staged here between task commit and job commit.
    make_df(spark, "a int", [(2,)]).write.parquet(
        f"{table.folder}/_temporary/0/task_1_0001_m_000000"
    )
    assert load.append_rows(make_df(spark, "a int", [(2,)]), table) == 1
    assert_same_rows(table.read(), [(1,), (2,)])


def test_delivery_load_resumes_from_storage_after_interruption(
    spark, warehouse, monkeypatch
):
    updates_df = updates(
        spark, *(update(n, n // 2, n, cancelled=n % 2) for n in (2, 3, 3, 4, 5, 14))
    )
    table = warehouse.raw_table("deliveries")
    log = LoadLog.of(warehouse)
    assert load.load_deliveries(updates_df.filter("batch_no = 1"), table, log) == [1]
    first_batch_rows = table.read().collect()

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LoadLog, "record", interrupt)
        load.load_deliveries(updates_df.filter("batch_no <= 2"), table, log)
    # Simulate a new session without a metastore, where only the table directories remain.
    for registered_table in (table, log.table):
        spark.sql(f"DROP TABLE {registered_table.identifier}")

    assert load.load_deliveries(updates_df, table, log) == [2, 7]
    assert load.load_deliveries(updates_df, table, log) == []
    assert_same_rows(
        load.get_loaded_deliveries(table, log), [(1, 1, 2), (2, 2, 2), (7, 3, 1)]
    )
    assert load.count_rows_per_delivery(table.read()) == {1: 2, 2: 2, 7: 1}
    assert_same_rows(table.read().filter("batch_no = 1"), first_batch_rows)


def test_delivery_with_missing_rows_is_not_logged(spark, warehouse, monkeypatch):
    table = warehouse.raw_table("deliveries")
    log = LoadLog.of(warehouse)
    monkeypatch.setattr(
        load, "with_load_timestamp", lambda df: df.filter("update_no <> 2")
    )
    with pytest.raises(checks.ValidationError, match="delivery 2"):
        load.load_deliveries(
            updates(spark, *(update(n, n, n) for n in (1, 2, 3))), table, log
        )
    assert_same_rows(load.get_loaded_deliveries(table, log), [(1, 1, 1)])


def test_corrected_delivery_is_removed_from_quarantine(spark, tmp_path):
    output_dirs = str(tmp_path / "cleaned"), str(tmp_path / "quarantine")

    def run_gate(*rows):
        report_df = gate.apply_quality_gate(updates(spark, *rows), *output_dirs)
        return report_df.select(
            "batch_no", "status", "published_rows", "quarantined_rows"
        )

    first_report_df = run_gate(
        update(1, 1, None), update(2, 2, 2), update(3, 2, 3, year=2024)
    )
    assert_same_rows(first_report_df, [(1, "pass", 1, 0), (2, "fail", 0, 2)])
    assert_same_rows(run_gate(update(2, 2, 2), update(3, 2, 3)), [(2, "pass", 2, 0)])
    assert [spark.read.parquet(path).count() for path in output_dirs] == [3, 0]


def test_late_arriving_row_is_merged_into_published_delivery(spark, tmp_path):
    output_dirs = str(tmp_path / "cleaned"), str(tmp_path / "quarantine")

    def run_gate(*rows, replace=False):
        report_df = gate.apply_quality_gate(
            updates(spark, *rows), *output_dirs, replace
        )
        return tuple(report_df.select("published_rows", "quarantined_rows").first())

    assert run_gate(*(update(n, 1, n) for n in range(100))) == (100, 0)
    assert run_gate(update(100, 1, 100), update(7, 1, 7)) == (101, 0)
    assert run_gate(update(101, 1, 101, year=2024)) == (0, 102)
    assert run_gate(update(200, 1, 200), replace=True) == (1, 0)


def test_late_arriving_rows_are_loaded_incrementally(spark, warehouse):
    table = warehouse.raw_table("deliveries")
    log = LoadLog.of(warehouse)
    updates_df = updates(spark, *(update(n, 1, n) for n in range(104)))
    for predicate in ("update_no < 100", "update_no < 103", "update_no = 103"):
        assert load.load_deliveries(updates_df.filter(predicate), table, log) == [1]
    assert_same_rows(
        load.get_loaded_deliveries(table, log), [(1, 1, 100), (1, 2, 3), (1, 3, 1)]
    )
    load_counts_df = table.read().groupBy("load_timestamp").count().select("count")
    assert_same_rows(load_counts_df, [(100,), (3,), (1,)])


def test_load_interrupted_during_write_keeps_completed_deliveries(
    spark, warehouse, monkeypatch
):
    table = warehouse.raw_table("deliveries")
    log = LoadLog.of(warehouse)
    updates_df = updates(spark, *(update(n, n, n) for n in (1, 2, 3)))
    original_replace = Table.replace_partitions

    def fail_on_third_batch(self, df, partition_by):
        if df.first().batch_no == 3:
            raise InterruptedError
        original_replace(self, df, partition_by)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", fail_on_third_batch)
        load.load_deliveries(updates_df, table, log)
    assert_same_rows(load.get_loaded_deliveries(table, log), [(1, 1, 1), (2, 2, 1)])
    assert load.load_deliveries(updates_df, table, log) == [3]


def test_appending_lot_does_not_double_count_existing_notice(spark, warehouse):
    table = warehouse.raw_table()
    load.replace_table(
        cleaning.clean_awards(awards(spark, award(1), award(None))), table
    )
    new_df = cleaning.clean_awards(
        awards(spark, award(1), award(None), award(2), award(2))
    )
    assert load.append_awards(new_df, table) == 4
    notices_df = table.read().filter("is_first_award").select("id_notice_can")
    assert_same_rows(notices_df, [(1,), (2,), (None,)])
