"""Tests for reading CSV exports. Malformed records are synthetic."""

import csv
import io
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tenderlens.schema import RECORDS_SCHEMA
from tenderlens.session import default_settings
from tenderlens.sources.csv_export import NULL_TOKENS, CsvExport, split_fields
from tenderlens.sources.csv_records import read_leading_records, read_records
from tests.builders import csv_record, make_df
from tests.comparison import assert_same_rows
from tests.plans import physical_plan


def write(path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def collect_in_order(records_df, *columns) -> list[tuple]:
    return [
        tuple(row) for row in records_df.orderBy("record_id").select(*columns).collect()
    ]


@pytest.mark.parametrize(
    "line_end, quoting", [("\n", csv.QUOTE_MINIMAL), ("\r\n", csv.QUOTE_ALL)]
)
def test_parses_quoted_fields_across_input_splits(spark, tmp_path, line_end, quoting):
    rng = random.Random(5)

    def random_field() -> str:
        return "".join(rng.choices('ab é,"\\\n\n\r', k=rng.choice([0, 3, 8, 400])))

    files = {
        name: [[random_field() for _ in range(3)] for _ in range(25)]
        for name in ("B.csv", "a %41+.csv", "sub/a.csv")
    }
    for name, rows in files.items():
        write(
            tmp_path / name,
            "".join(csv_record(row, quoting) + line_end for row in rows),
        )

    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        records_df = read_records(spark, str(tmp_path))
    actual = collect_in_order(
        records_df, "file_name", split_fields(F.col("record_text"))
    )
    assert actual == [(name, row) for name, rows in files.items() for row in rows]


@pytest.mark.parametrize("split_bytes, lines_per_batch", [(40, 10_000), (700, 3)])
def test_parser_matches_csv_module_on_random_text(
    spark, tmp_path, split_bytes, lines_per_batch
):
    rng = random.Random(split_bytes)
    # The suffix closes any open quote, regardless of the preceding parser state.
    file_indices = range(split_bytes // 10)
    texts = ["".join(rng.choices('aé,,"""\n\n', k=250)) + 'x"x\n' for _ in file_indices]
    expected = []
    for index, text in enumerate(texts):
        write(tmp_path / f"{index:03}.csv", text)
        expected += (
            (f"{index:03}.csv", row or [""]) for row in csv.reader(io.StringIO(text))
        )

    settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(lines_per_batch),
    }
    with default_settings(spark, settings):
        records_df = read_records(spark, str(tmp_path))
        assert (
            collect_in_order(
                records_df, "file_name", split_fields(F.col("record_text"))
            )
            == expected
        )


@pytest.mark.parametrize(
    "bare, multi_line", [((10, 990), ()), ((10,), range(50, 1000, 100))]
)
def test_trailing_quote_in_unquoted_field_drops_no_records(
    spark, tmp_path, bare, multi_line
):
    raw_names = dict.fromkeys(bare, 'Monitor 24"') | dict.fromkeys(
        multi_line, '"two\nlines"'
    )
    lines = (f"{n},{raw_names.get(n, 'Alpha')},2020\n" for n in range(1000))
    write(tmp_path / "a.csv", "ID_NOTICE_CAN,WIN_NAME,YEAR\n" + "".join(lines))
    df = CsvExport.read(spark, str(tmp_path)).award_rows()
    parsed_names = dict.fromkeys(bare, 'Monitor 24"') | dict.fromkeys(
        multi_line, "two\nlines"
    )
    expected = [(n, parsed_names.get(n, "Alpha"), 2020) for n in range(1000)]
    assert_same_rows(df.select("id_notice_can", "win_name", "year"), expected)


def test_parallelism_change_between_scans_drops_no_lines(spark, tmp_path):
    write(tmp_path / "a.csv", "line\n" * 1000)
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    with default_settings(
        spark, {parallelism_key: "7", "spark.sql.files.openCostInBytes": "1"}
    ):
        records_df = read_records(spark, str(tmp_path))
        spark.conf.set(parallelism_key, "3")
        assert records_df.select("record_id").distinct().count() == 1000


def test_file_modified_between_scans_raises(spark, tmp_path):
    write(tmp_path / "a.csv", "line\n" * 10)
    records_df = read_records(spark, str(tmp_path))
    write(tmp_path / "a.csv", "long line\n" * 5)
    with pytest.raises(PythonException, match="has 5 lines, and had 10"):
        records_df.collect()


def test_rows_are_read_without_a_shuffle(spark, tmp_path):
    write(tmp_path / "a.csv", 'YEAR,WIN_NAME\n2020,"two\nlines"\n')
    plan = physical_plan(CsvExport.read(spark, str(tmp_path)).award_rows())
    assert "Exchange hashpartitioning" not in plan and plan.count("FileScan text") == 1


def test_parses_multiline_header_across_input_splits(spark, tmp_path):
    write(tmp_path / "a.csv", 'YEAR,"A NOTE\nOF THREE\nLINES",CPV\n2020,x,45\n')
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "10"}):
        export = CsvExport.read(spark, str(tmp_path))
    assert export.award_rows().select("year", "cpv").collect() == [(2020, 45)]
    assert export.data_line_count() == 1


def test_handles_thousands_of_distinct_header_columns(spark):
    files = [(f"{n}.csv", [f"YEAR,NOTE_{n}", "20x,text"]) for n in range(2100)]
    records = ((name, text) for name, lines in files for text in lines)
    records_df = make_df(
        spark, RECORDS_SCHEMA.toDDL(), ((n, *pair) for n, pair in enumerate(records))
    )
    export = CsvExport(records_df)
    assert export.problems().count() == export.numbered_rows().count() == 2100


def test_reads_leading_records_without_opening_later_files(spark, tmp_path):
    write(tmp_path / "1 %.csv", 'A\n"1' + "\n" * 20 + '"\n')
    write(tmp_path / "2.csv", "B\n2\n3\n4\n")
    write(tmp_path / "3.csv.gz", "not compressed, so that reading it would fail")
    actual = collect_in_order(
        read_leading_records(spark, str(tmp_path), 3), "file_name", "record_text"
    )
    first_file_records = [("1 %.csv", "A"), ("1 %.csv", '"1' + "\n" * 20 + '"')]
    assert actual == [
        *first_file_records,
        ("2.csv", "B"),
        ("2.csv", "2"),
        ("2.csv", "3"),
    ]


def test_strips_byte_order_mark_from_single_file(spark, tmp_path):
    write(tmp_path / "one.csv", "\N{ZERO WIDTH NO-BREAK SPACE}YEAR\n2020")
    records_df = read_records(spark, str(tmp_path / "one.csv"))
    assert collect_in_order(records_df, "*") == [
        (1, "one.csv", "YEAR"),
        (2, "one.csv", "2020"),
    ]


def test_reads_part_files_as_one_file(spark, tmp_path):
    write(tmp_path / "a.csv" / "part-0", 'A,B\n1,"cut\n')
    write(tmp_path / "a.csv" / "part-1", 'here"\n2,x\n')
    records_df = read_records(spark, str(tmp_path), in_parts=True)
    expected = [("a.csv", text) for text in ("A,B", '1,"cut\nhere"', "2,x")]
    assert collect_in_order(records_df, "file_name", "record_text") == expected


def test_stray_and_unclosed_quotes_do_not_merge_records(spark, tmp_path):
    texts = ["A,B", '1,24" wide', '2,"two\nlines"', '3,"never closed', "4,x", "5,y"]
    write(tmp_path / "a.csv", "\n".join(texts))
    write(tmp_path / "b.csv", 'A,B\n6,"also\ntwo"')
    actual = collect_in_order(read_records(spark, str(tmp_path)), "record_text")
    assert actual == list(zip([*texts, "A,B", '6,"also\ntwo"']))


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory) -> CsvExport:
    csv_dir = tmp_path_factory.mktemp("export")
    lines = [
        "YEAR,WIN_NAME,Note.1,ROW_NO",
        '2020.0," A ""q"", b",x,9',
        "",
        "2021",
        "1,2,3,4,",
    ]
    write(csv_dir / "1.csv", "\n".join(lines))
    write(
        csv_dir / "2.csv",
        'win_name,DT_AWARD,Year,YEAR\n"NA",31/02/20,20x,2019\nB,N/A,2022,1\n',
    )
    write(csv_dir / "3.csv", "CPV\n")
    return CsvExport.read(spark, str(csv_dir))


def test_columns_resolve_by_name_and_rows_are_numbered_per_file(export):
    df = export.numbered_rows()
    assert_same_rows(
        df.select("file_name", "record_no", "year", "win_name", "dt_award", "cpv"),
        [
            ("1.csv", 1, 2020, ' A "q", b', None, None),
            ("1.csv", 2, 2021, None, None, None),
            ("2.csv", 1, None, None, "31/02/20", None),
            ("2.csv", 2, 2022, "B", None, None),
        ],
    )


def test_unknown_columns_are_preserved_as_strings(export):
    ordered_df = export.award_rows().orderBy("row_no")
    rows = ordered_df.select("year", "`note.1`", "source_row_no").collect()
    assert rows == [
        (2020, "x", "9"),
        (2021, None, None),
        (None, None, None),
        (2022, None, None),
    ]


def test_reports_malformed_records_and_invalid_values(export):
    assert_same_rows(
        export.problems().drop("record_id"),
        [
            ("1.csv", "missing_fields", "", "2021"),
            ("1.csv", "surplus_fields", "", "1,2,3,4,"),
            ("2.csv", "bad_number", "year", "20x"),
            ("2.csv", "bad_date", "dt_award", "31/02/20"),
        ],
    )


def test_custom_null_tokens_preserve_na_country_code(spark, tmp_path):
    write(tmp_path / "a.csv", "ISO_COUNTRY_CODE\nNA\nNULL\n")
    export = CsvExport.read(
        spark, str(tmp_path), [token for token in NULL_TOKENS if token != "NA"]
    )
    assert_same_rows(export.award_rows().select("iso_country_code"), [("NA",), (None,)])
