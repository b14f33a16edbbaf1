"""Tests for export record reconciliation and type inference. Malformed records are synthetic."""

import math

import pytest
from pyspark.sql.types import DateType, IntegerType, StringType

from tenderlens.jobs import clean, convert, refresh
from tenderlens.quality.checks import ValidationError
from tenderlens.sources.csv_export import CsvExport
from tests.comparison import assert_same_rows

HEADER = "ID_NOTICE_CAN,CANCELLED,YEAR,ISO_COUNTRY_CODE,TOP_TYPE,VALUE_EURO_FIN_2,DT_AWARD,LOTS"
FILES = {
    "a.csv": [
        HEADER,
        "1,1,2020,FR,OPE,10,1/2/20,2",
        '2,0,2020,FR,OPE 24",10,1/2/20,2.0',
        "",
        '3,0,2020,FR,"two\nlines",10,1/2/20,x',
        '4,1,2020,FR,OPE,10,1/2/20,2,"one too\nmany"',
    ],
    "b.csv": [HEADER, "2,0,2020", "1", "5,1.0"],
    "c.csv": [HEADER],
}


@pytest.fixture
def export_path(tmp_path) -> str:
    (export_dir := tmp_path / "export").mkdir()
    for name, records in FILES.items():
        (export_dir / name).write_text("\n".join(records))
    return str(export_dir)


def test_records_are_written_cancelled_or_skipped(spark, export_path, tmp_path):
    output = str(tmp_path / "cleaned")
    report = clean.clean_export(
        spark, export_path, output, extra_types={"LOTS": IntegerType()}
    )
    output_df = spark.read.parquet(output)
    assert (output_df.count(), report.rows_removed, report.records_skipped) == (4, 2, 2)
    assert report.records == 8
    assert_same_rows(output_df.select("lots"), [(2,), (None,), (None,), (None,)])


def test_full_refresh_quarantines_malformed_records(
    spark, warehouse, export_path, tmp_path
):
    quarantine = str(tmp_path / "quarantine")
    refresh.full_refresh(
        export_path, str(tmp_path / "out"), warehouse, quarantine=quarantine
    )
    problem_counts_df = spark.read.parquet(quarantine).groupBy("problem").count()
    assert_same_rows(problem_counts_df, [("surplus_fields", 1), ("missing_fields", 3)])


def test_reconciles_record_counts_per_file(spark, export_path, tmp_path):
    output = str(tmp_path / "cleaned")
    quarantine = str(tmp_path / "quarantine")
    report_df = clean.reconcile_export(
        CsvExport.read(spark, export_path), output, quarantine
    )
    assert_same_rows(
        report_df,
        [
            ("a.csv", 5, 1, 1, 1, 2, 0, 2),
            ("b.csv", 3, 0, 0, 1, 2, 2, 1),
            ("c.csv", 0, 0, 0, 0, 0, 0, 0),
        ],
    )
    assert spark.read.parquet(quarantine).collect() == [
        (7, "a.csv", FILES["a.csv"][-1])
    ]


def test_line_count_mismatch_writes_no_output(spark, export_path, tmp_path):
    export = CsvExport.read(spark, export_path)
    (tmp_path / "export" / "b.csv").write_text("")
    with pytest.raises(ValidationError, match="read 7 of the export's 10 lines"):
        clean.reconcile_export(
            export, str(tmp_path / "cleaned"), str(tmp_path / "quarantine")
        )
    assert [path.name for path in tmp_path.iterdir()] == ["export"]


def test_types_are_inferred_from_all_values_unless_declared(spark, tmp_path):
    (export_dir := tmp_path / "export").mkdir()
    (export_dir / "a.csv").write_text(
        "Code,Big,Amount,Note,Blank,,code,Day,Zip\n"
        " 0330 ,9223372036854775808,2020.0,12,NA,x,y,2020-02-01,01234\n"
        "-5,1,1e999,twelve\n"
    )
    (export_dir / "b.csv").write_text('"CODE",File_Name\n"+7",1\n1,2,surplus\n')
    overrides = {"DAY": DateType(), "zip": StringType()}
    output = str(tmp_path / "out")
    profile_df = convert.convert_export(
        CsvExport.read(spark, str(export_dir)), output, overrides
    )
    assert_same_rows(
        profile_df,
        [
            ("code", "bigint", 2, 3, 0, 3, -5.0, 330.0),
            ("big", "double", 1, 2, 1, 2, 1.0, 2.0**63),
            ("amount", "double", 1, 2, 1, 2, 2020.0, 2020.0),
            ("note", "string", 1, 2, 1, 1, None, None),
            ("blank", "double", 1, 0, 3, 0, None, None),
            ("day", "date", 1, 1, 2, 0, None, None),
            ("zip", "string", 1, 1, 2, 1, None, None),
            ("file_name", "bigint", 1, 1, 2, 1, 1.0, 1.0),
        ],
    )
    output_df = (
        spark.read.parquet(output).orderBy("row_no").select("code", "amount", "zip")
    )
    assert output_df.collect() == [
        (330, 2020.0, "01234"),
        (-5, math.inf, None),
        (7, None, None),
    ]
