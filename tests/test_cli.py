"""End-to-end CLI tests that run commands in the order an operator would."""

import pytest

from tenderlens import cli
from tenderlens.jobs import publish
from tenderlens.plans import cleaning
from tenderlens.sources.load_log import LoadLog
from tests.builders import award, awards, update, updates, write_csv
from tests.comparison import assert_same_rows


def run(*args) -> int:
    return cli.main([str(arg) for arg in args])


@pytest.fixture
def place(warehouse) -> list[str]:
    layers = [
        "--raw",
        warehouse.raw,
        "--staging",
        warehouse.staging,
        "--marts",
        warehouse.marts,
    ]
    return ["--warehouse", warehouse.root, *layers]


@pytest.fixture
def odd_export(spark, odd_dir) -> list[str]:
    return ["--export", f"{odd_dir}/award_rows.parquet", "--format", "parquet"]


def test_pipeline_builds_reports_then_merges_updates(spark, warehouse, place, tmp_path):
    rows = [award(1), award(1), award(2, iso_country_code=None)]
    export_dir = write_csv(tmp_path / "export" / "a.csv", *rows)
    cleaned_dir = tmp_path / "cleaned"
    updates_dir = tmp_path / "updates"

    partition_args = ["--partition-by", "award_year"]
    assert (
        run("clean", "--export", export_dir, "--output", cleaned_dir, *partition_args)
        == 0
    )
    assert run("load", "--cleaned", cleaned_dir, *place) == 0
    assert run("check-sources", *place) == 0
    assert run("check-sources", *place, "--strict") == 1
    assert run("build-marts", *place) == 0
    assert run("report", *place, "--output", tmp_path / "reports") == 0
    vendors_df = spark.read.parquet(str(tmp_path / "reports" / "top_vendors"))
    assert vendors_df.collect() == [("Alpha", "FR", 2, 0.0, 100.0)]

    updates(spark, update(1, 1, 2, cancelled=1)).write.parquet(str(updates_dir))
    notices_dir = tmp_path / "notices"
    assert (
        run(
            "merge",
            "--updates",
            updates_dir,
            "--notices",
            notices_dir,
            "--mart",
            "live",
            *place,
        )
        == 0
    )
    assert run("history", "--updates", updates_dir, *place) == 0
    assert_same_rows(
        warehouse.mart_table("live").read().select("buyer_country"), [("FR",)]
    )
    assert warehouse.mart_table("notice_history").read().count() == 3


@pytest.mark.parametrize(
    "command, reports",
    [
        ("profile", set(publish.PROFILES)),
        ("missingness", {"missingness"}),
        ("explore", {*publish.DISTRIBUTIONS, "procedure_pivot"}),
    ],
)
def test_profiling_commands_write_expected_reports(
    odd_export, tmp_path, command, reports
):
    assert run(command, *odd_export, "--head", 50, "--output", tmp_path) == 0
    assert {path.name for path in tmp_path.iterdir()} == reports


def test_profile_applies_row_limit_and_declared_types_to_csv(spark, tmp_path):
    export_dir = write_csv(
        tmp_path / "export" / "a.csv", *(award(n, lots=n) for n in range(10))
    )
    options = ["--head", 3, "--types", "LOTS int", "--output", tmp_path / "out"]
    assert run("profile", "--export", export_dir, *options) == 0
    profile_df = spark.read.parquet(str(tmp_path / "out" / "schema_profile"))
    lots_profile = profile_df.filter("column_name = 'lots'").first()
    assert (lots_profile.data_type, lots_profile.row_count) == ("int", 3)


def test_reconcile_convert_and_drift_commands(spark, odd_dir, tmp_path):
    export_args = [
        "--export",
        write_csv(tmp_path / "export" / "a.csv", award(1), award(2, cancelled=1)),
    ]
    outputs = [tmp_path / name for name in ("cleaned", "converted", "drift")]
    assert (
        run(
            "reconcile",
            *export_args,
            "--output",
            outputs[0],
            "--quarantine",
            tmp_path / "bad",
        )
        == 0
    )
    assert run("convert", *export_args, "--output", outputs[1]) == 0
    updates_args = ["--updates", f"{odd_dir}/award_updates.parquet"]
    assert run("drift", *export_args, *updates_args, "--output", outputs[2]) == 0
    assert [spark.read.parquet(str(path)).count() for path in outputs] == [1, 2, 5 * 38]


def test_append_and_encode_commands(spark, warehouse, place, tmp_path):
    cleaned_dir = str(tmp_path / "cleaned")
    encoded_dir = str(tmp_path / "encoded")
    cleaning.clean_awards(awards(spark, award(1))).write.parquet(cleaned_dir)
    assert run("load", "--cleaned", cleaned_dir, *place) == 0
    assert run("append", "--cleaned", cleaned_dir, *place) == 0
    assert (
        warehouse.raw_table().read().count()
        == LoadLog.of(warehouse).read().count()
        == 2
    )
    assert run("encode", "--cleaned", cleaned_dir, "--output", encoded_dir) == 0
    assert spark.read.parquet(encoded_dir).first().IS_FIRST_AWARD == "Y"


def test_deliveries_are_loaded_gated_and_streamed(
    spark, warehouse, place, odd_export, tmp_path
):
    def count_rows(subdir: str) -> int:
        return spark.read.parquet(str(tmp_path / subdir)).count()

    updates_dir = str(tmp_path / "updates")
    outlier = update(1, 1, 1, award_value_euro_fin_1=1e12)
    updates(spark, outlier, outlier, update(2, 2, 2, year=2024)).write.parquet(
        updates_dir
    )
    output_args = ["--output", tmp_path / "good", "--quarantine", tmp_path / "bad"]
    assert run("load-deliveries", "--updates", updates_dir, *place) == 0
    assert run("gate", "--updates", updates_dir, *output_args) == 0
    assert (
        run(
            "stream",
            "clean-awards",
            "--source",
            updates_dir,
            "--output",
            tmp_path / "stream",
        )
        == 0
    )
    assert (
        run(
            "alert",
            *odd_export,
            "--source",
            updates_dir,
            "--output",
            tmp_path / "alert",
        )
        == 0
    )
    assert warehouse.raw_table("deliveries").read().count() == 2
    assert list(map(count_rows, ["good", "bad", "stream/table", "alert/table"])) == [
        1,
        1,
        2,
        1,
    ]


def test_train_and_score_commands(spark, odd_export, tmp_path):
    model_args = ["sme-status", "--model", tmp_path / "model", *odd_export]
    assert run("train", *model_args) == 0
    assert run("score", *model_args, "--output", tmp_path / "scores") == 0
    assert 0 < spark.read.parquet(str(tmp_path / "scores")).first().probability < 1


def test_query_command_prints_named_query_result(spark, odd_dir, capsys):
    assert run("query", "duplication_profile", "--data", odd_dir) == 0
    assert "unique_notices" in capsys.readouterr().out
