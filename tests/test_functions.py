"""Edge-case tests for column functions."""

import contextlib
import itertools
import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from tenderlens.functions import categories, dates, numbers, text
from tests.builders import make_df


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against ``{input: expected}`` cases."""

    def assert_outputs(column_fn, input_type: str, cases: dict) -> None:
        input_df = make_df(spark, f"value {input_type}", [(value,) for value in cases])
        outputs = [
            row[0] for row in input_df.select(column_fn(F.col("value"))).collect()
        ]
        assert dict(zip(cases, outputs, strict=True)) == cases

    return assert_outputs


def test_parse_short_date(check):
    valid = {
        "22/12/17": date(2017, 12, 22),
        "1/2/20": date(2020, 2, 1),
        "29/02/00": date(2000, 2, 29),
        "01/01/68": date(2068, 1, 1),
        "01/01/69": date(1969, 1, 1),
    }
    bad_dates = ["31/02/20", "29/02/21", "0/1/20", "1/13/20"]
    bad_formats = [
        None,
        "",
        "22/12/2017",
        "001/2/20",
        "1/2/2",
        " 1/2/20",
        "1/2/20\n",
        "2020-02-01",
    ]
    check(
        dates.parse_short_date, "string", valid | dict.fromkeys(bad_dates + bad_formats)
    )


def test_parse_short_date_matches_strptime(check):
    def parse_or_none(date_str: str) -> date | None:
        with contextlib.suppress(ValueError):
            return datetime.strptime(date_str, "%d/%m/%y").date()

    parts = itertools.product(range(33), range(14), range(100))
    date_strings = [f"{day:02}/{month:02}/{year:02}" for day, month, year in parts]
    check(
        dates.parse_short_date,
        "string",
        {value: parse_or_none(value) for value in date_strings},
    )


def test_utc_day_ignores_session_time_zone(spark, check):
    cases = {
        datetime(2023, 12, 31, 23, 59, 59, 999_999, timezone.utc): date(2023, 12, 31),
        datetime(2024, 1, 1, tzinfo=timezone.utc): date(2024, 1, 1),
        datetime(1969, 12, 31, 23, tzinfo=timezone.utc): date(1969, 12, 31),
    }
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        check(dates.utc_day, "timestamp", cases)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_capped_value(check):
    invalid = dict.fromkeys([None, math.nan, -5.0, 0.0])
    capped = {0.01: 0.01, 100.0: 100.0, 1e13: 100.0, math.inf: 100.0}
    check(lambda value: numbers.capped_value(value, 100.0), "double", invalid | capped)
    check(
        lambda value: numbers.capped_value(value, None),
        "double",
        invalid | {1e13: 1e13},
    )


def test_percent_rounds_half_up_and_handles_zero_denominator(check):
    cases = {4000: 0.03, 32: 3.13, 3: 33.33, 0: None, None: None}
    check(
        lambda denominator: numbers.percent(F.lit(1), denominator, 2), "bigint", cases
    )


def test_parse_number_as_double(check):
    valid = {"1.5E6": 1.5e6, " -2. ": -2.0, "+.5": 0.5, "007": 7.0, "1e-2": 0.01}
    invalid = [
        None,
        "",
        ".",
        "e5",
        "1e",
        "12 500,00",
        "1d",
        "0x10",
        "Infinity",
        "\t1",
        "1\n",
    ]
    check(
        lambda c: numbers.parse_number(c, DoubleType()),
        "string",
        valid | dict.fromkeys(invalid),
    )


def test_parse_number_as_integer(check):
    years = dict.fromkeys(
        ["2020", "02020", "2020.0", " +2020 ", "2.02e3", "20200E-1"], 2020
    )
    edge_cases = {"-3": -3, "0.0": 0, "0e-5": 0, "2147483647": 2**31 - 1}
    invalid = [
        "2020.5",
        "1e-1",
        "2147483648",
        "1e999999999999",
        "1." + "0" * 40 + "1",
        "x",
        None,
    ]
    cases = years | edge_cases | dict.fromkeys(invalid)
    check(lambda c: numbers.parse_number(c, IntegerType()), "string", cases)

    beyond_double_precision = {
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775808": None,
    }
    check(
        lambda c: numbers.parse_number(c, LongType()), "string", beyond_double_precision
    )


def test_first_member(check):
    valid = dict.fromkeys(
        ["PT", "PT---ES", "PT ---ES", "\tPT", "\N{NO-BREAK SPACE}PT\n"], "PT"
    )
    others = {
        "pt": "pt",
        "---PT": "",
        "nan---PT": None,
        " nan ": None,
        "NaN": "NaN",
        None: None,
    }
    check(text.first_member, "string", valid | others)


def test_yes_no_flag(check):
    unknown = dict.fromkeys(["y", "yes", "1", "Y---N", "Y ", None])
    check(text.yes_no_flag, "string", {"Y": True, "N": False} | unknown)


def test_name_key_ignores_case_whitespace_and_punctuation(check):
    cases = {
        " Santé-2 S.A. ": "santé2sa",
        "ЖИЛ-Строй": "жилстрой",
        "ΟΔΟΣ ΑΕ": "οδοσαε",
        "ΟΔΟΣΑΕ": "οδοσαε",
        "Οδος ΑΕ": "οδοσαε",
        "m² & ½": "m",
        "...": "",
    }
    check(text.name_key, "string", cases)


def test_cpv_divisions_and_labels(check):
    check(
        categories.cpv_division,
        "bigint",
        {72300000: "72", 3300000: "33", 5: "5", None: None},
    )
    padded = {72300000: "72", 3300000: "03"}
    check(lambda code: categories.cpv_division(code, pad=True), "bigint", padded)
    labels = {"72": "72 — IT services", "15": "15 — Other"}
    check(categories.cpv_display_label, "string", labels)


def test_covid_periods(check):
    years = dict(
        zip(range(2018, 2024), ["pre_covid"] * 2 + ["covid"] * 2 + ["post_covid"] * 2)
    )
    check(
        categories.covid_period,
        "int",
        years | dict.fromkeys([2017, 2024, None], "unknown"),
    )


def test_value_bands(check):
    cases = {
        49_999.99: "low",
        5e4: "mid",
        5e5: "high",
        5e6: "very_high",
        None: "unknown",
    }
    check(categories.value_band, "double", cases)


def test_competition_levels(check):
    levels = {1.0: "single_bidder", 6.0: "medium", 10.0: "medium", 11.0: "high"}
    low = dict.fromkeys([0.0, 2.0, 5.0], "low")
    unknown = dict.fromkeys([None, math.nan], "unknown")
    check(categories.competition_level, "double", levels | low | unknown)


def test_procedure_categories_match_in_column_and_sql_expressions(check):
    known = {"OPE": "open", "NIC": "restricted", "AWP": "direct", "COD": "negotiated"}
    cases = known | dict.fromkeys(["ZZZ", "ope", "OPE ", None], "other")
    check(categories.PROCEDURE_CATEGORIES.of, "string", cases)
    check(
        lambda _: F.expr(categories.PROCEDURE_CATEGORIES.sql("value")), "string", cases
    )
