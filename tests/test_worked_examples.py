"""Tests for analysis and audit queries using small synthetic inputs and hand-computed results.

A query and its reference SQL could share a logic error, so the expected values rely on neither.
"""

import math
from datetime import date

import pytest
from pyspark.sql import DataFrame

from tenderlens.catalogue import all_queries
from tenderlens.schema import VALUE_CAP_EUR
from tests.builders import (
    DEFAULT_AWARD,
    award,
    with_row_numbers,
    update,
    write_data_folder,
)
from tests.comparison import assert_same_rows

DEFAULT_BUYER_NAME = DEFAULT_AWARD["cae_name"]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, rows: list[dict], **tables: list[dict]) -> DataFrame:
        data_dir = write_data_folder(
            tmp_path, award_rows=with_row_numbers(rows), **tables
        )
        return all_queries()[name](spark, data_dir)

    return run_query


def notices(columns: str, *rows: tuple) -> list[dict]:
    """Build default notices with sequential IDs from 1, overriding the given columns."""
    overrides = (dict(zip(columns.split(), row, strict=True)) for row in rows)
    return [
        award(notice_id) | fields for notice_id, fields in enumerate(overrides, start=1)
    ]


def test_market_concentration(run):
    wins = ("A", 40), ("B", 10), ("B", 10), ("C", 20), ("D", 10), ("E", 10), ("F", None)
    result = run("market_concentration", notices("win_name value_euro_fin_2", *wins))
    assert_same_rows(result, [("FR", "45", 2020, 6, 5, 100.0, 2600.0, 40.0, 90.0)])


def test_buyer_dependence(run):
    wins = notices(
        "win_name value_euro_fin_2", ("B", 30), ("A", 10), ("A", 20), ("C", 15)
    )
    assert_same_rows(
        run("buyer_dependence", wins),
        [("FR", DEFAULT_BUYER_NAME, 4, 3, 75.0, "A", "FR", 40.0)],
    )


def test_vendor_spend_curve(run):
    wins = notices(
        "win_name value_euro_fin_2", ("C", 20), ("B", 20), ("D", 50), ("A", 10)
    )
    expected = [
        ("D", "FR", 1, 50.0, 50.0, 25.0),
        ("B", "FR", 2, 20.0, 70.0, 50.0),
        ("C", "FR", 3, 20.0, 90.0, 75.0),
        ("A", "FR", 4, 10.0, 100.0, 100.0),
    ]
    assert_same_rows(run("vendor_spend_curve", wins), expected)


def test_incumbent_wins(run):
    rows = notices(
        "win_name dt_award top_type",
        ("B", "1/1/21", "OPE"),
        ("A", "1/1/20", "OPE"),
        ("B", "1/1/20", "AWP"),
        ("A", "1/1/19", "OPE"),
    )
    expected = [(2020, "open", 1, 1, 100.0), (2020, "direct", 1, 0, 0.0)]
    assert_same_rows(
        run("incumbent_wins", rows), [*expected, (2021, "open", 1, 1, 100.0)]
    )


def test_direct_award_bursts_use_89_day_lookback(run):
    direct_awards = (
        ("AWP", "1/1/20", 1),
        ("AWP", "30/3/20", 10),
        ("NOC", "31/3/20", None),
    )
    rows = notices(
        "top_type dt_award value_euro_fin_2", *direct_awards, ("OPE", "31/3/20", 100)
    )
    expected = [
        (2, "FR", DEFAULT_BUYER_NAME, "Alpha", date(2020, 3, 30), 2, 11.0),
        (3, "FR", DEFAULT_BUYER_NAME, "Alpha", date(2020, 3, 31), 2, 10.0),
    ]
    assert_same_rows(run("direct_award_bursts", rows), expected)


def test_savings_by_competition(run):
    lots = (1, 100, 110), (1, 300, 270), (1, 0, 5)
    rows = notices("number_offers award_est_value_euro award_value_euro", *lots)
    expected = [("covid", "single_bidder", 2, 1.0, 0.95, 50.0)]
    assert_same_rows(run("savings_by_competition", rows), expected)


def test_single_bidder_rates(run):
    tenders = ("X", 1), ("X", 2), ("Y", 1), ("Y", 3), ("Z", 4), ("Z", 0)
    tied_buyers = [("FR", buyer, 2, 1, 50.0, 40.0, 1) for buyer in "XY"]
    result = run("single_bidder_rates", notices("cae_name number_offers", *tenders))
    assert_same_rows(result, [*tied_buyers, ("FR", "Z", 1, 0, 0.0, 40.0, 3)])


def test_vendor_cohorts(run):
    wins = ("A", "1/1/19"), ("B", "1/1/19"), ("A", "1/1/21"), ("C", "1/1/21")
    expected = [
        (2019, 2019, 2, 2, 100.0, 2000.0),
        (2019, 2021, 2, 1, 50.0, 1000.0),
        (2021, 2021, 1, 1, 100.0, 1000.0),
    ]
    assert_same_rows(
        run("vendor_cohorts", notices("win_name dt_award", *wins)), expected
    )


def test_cross_border_flows(run):
    rows = notices(
        "win_country_code value_euro_fin_2", ("FR", 30), ("DE---FR", 10), ("---DE", 5)
    )
    domestic = ("covid", "FR", "FR", False, 1, 30.0, 75.0)
    cross_border = ("covid", "FR", "DE", True, 1, 10.0, 25.0)
    assert_same_rows(run("cross_border_flows", rows), [domestic, cross_border])


def test_single_stratum_yields_crude_odds_ratio_and_confidence_interval(run):
    pre_covid = [
        (2019, procedure, DEFAULT_BUYER_NAME) for procedure in ("AWP", "OPE", "OPE")
    ]
    covid = [
        (2020, procedure, DEFAULT_BUYER_NAME) for procedure in ("AWP", "AWP", "OPE")
    ]
    rows = notices(
        "year top_type cae_name", *pre_covid, *covid, (2020, "AWP", "Newcomer")
    )
    result = run("covid_hypothesis_tests", rows).collect()
    ci_factor = math.exp(1.96 * math.sqrt(1 / 2 + 1 / 1 + 1 / 1 + 1 / 2))
    expected = [("direct", "covid", 1, 6, 4.0, 4 / ci_factor, 4 * ci_factor)]
    assert_same_rows((row for row in result if row.stratum_count), expected)
    assert [row[2:] for row in result if not row.stratum_count] == [
        (0, 0, None, None, None)
    ] * 5


def test_notice_conflicts(run):
    rows = [award(1), *[award(1, top_type=None)] * 2, award(1, cancelled=1, cpv=1)]
    assert_same_rows(run("notice_conflicts", rows), [(1, "top_type", 2, 3, 2)])


def test_repeated_awards(run):
    rows = [award(1), award(1, id_award=""), award(1, value_euro=math.nan)]
    assert_same_rows(run("repeated_awards", rows), [(1, 3, 1, None, 2)])


def test_republished_notices(run):
    rows = [
        award(7),
        award(3, dt_award="15/3/20"),
        award(5),
        award(1, win_name="alpha"),
    ]
    assert_same_rows(
        run("republished_notices", rows), [(5, 3, 3, 1000.0), (7, 3, 3, 1000.0)]
    )


def test_value_outliers(run):
    rows = notices("value_euro_fin_2", (1,), (10,), (100,), (1000,), (1e9,))
    assert_same_rows(run("value_outliers", rows), [(5, "45", 1e9, 100.0, 7 * 0.6745)])


def test_lot_value_reconciliation(run):
    lots = [
        ("B", 500, 1),
        ("A", 100, 0),
        ("A", 100, 0),
        ("B", 300, 0),
        ("A", math.inf, 0),
    ]
    rows = [
        award(1, win_name=n, award_value_euro_fin_1=v, cancelled=c) for n, v, c in lots
    ]
    rows += [
        award(2, value_euro_fin_2=0),
        award(2, win_name="B", award_value_euro_fin_1=5),
    ]
    rows.append(award(3))
    expected = [
        (1, 1000.0, 3, 2, 400.0, 2.5, 25.0),
        (2, None, 2, 1, 5.0, None, 0.0),
        (3, 1000.0, 1, 0, None, None, None),
    ]
    assert_same_rows(run("lot_value_reconciliation", rows), expected)


def test_delivery_drift(run):
    baseline = notices(
        "top_type value_euro", ("OPE", 1), ("OPE", 2), ("OPE", 3), ("RES", 4)
    )
    values = [("OPE", 4), ("AWP", 9), (None, math.nan), (None, None)]
    updates = [
        update(n, 1, n, top_type=t, value_euro=v) for n, (t, v) in enumerate(values)
    ]
    result = run("delivery_drift", baseline, award_updates=updates + updates[:1])
    expected = [
        (1, "top_type", 50.0, 0.0, 1, 0.5),
        (1, "value_euro", 50.0, 0.0, 1, 0.75),
        (1, "id_notice_can", 0.0, 0.0, 1, None),
        (1, "crit_code", 100.0, 100.0, 0, None),
    ]
    assert_same_rows(
        result.filter(result.column_name.isin([row[1] for row in expected])), expected
    )


def test_delivery_drift_with_empty_strings_special_floats_and_null_batch_numbers(run):
    baseline = notices(
        "top_type value_euro", ("", -0.0), ("a", -5), (None, math.inf), ("a", math.nan)
    )
    values = [
        (1, "", 0.0),
        (1, "A", -math.inf),
        (2, None, math.inf),
        (None, "b", 7),
        (0, "A", 3),
    ]
    updates = [
        update(n, 1, n, top_type=t, value_euro=v) for n, (_, t, v) in enumerate(values)
    ]
    updates = [
        row | {"batch_no": batch_no} for row, (batch_no, _, _) in zip(updates, values)
    ]
    result = run("delivery_drift", baseline, award_updates=updates * 2)
    expected = [
        (1, "top_type", 0.0, 20.0, 0, 0.5),
        (1, "value_euro", 0.0, 20.0, 1, 0.5),
        (2, "top_type", 100.0, 20.0, 0, None),
        (2, "value_euro", 0.0, 20.0, 0, 0.75),
    ]
    assert_same_rows(
        result.filter(result.column_name.isin("top_type", "value_euro")), expected
    )


def test_delivery_drift_with_empty_baseline(run):
    result = run("delivery_drift", [], award_updates=[update(1, 1, 1)])
    expected = [
        (1, name, 0.0, None, 1, None) for name in ("top_type", "value_euro_fin_2")
    ]
    assert_same_rows(
        result.filter(result.column_name.isin([row[1] for row in expected])), expected
    )


def test_delivery_drift_without_updates(run):
    assert run("delivery_drift", [award(1)]).isEmpty()


def test_cleaning_audit(run):
    rows = [
        award(1, cancelled=1, dt_award="x"),
        award(1, dt_award="31/02/20", value_euro_fin_2=0, win_country_code="FR---DE"),
        award(1, dt_dispatch="2020-01-01", value_euro_fin_2=VALUE_CAP_EUR + 11),
    ]
    assert_same_rows(
        run("cleaning_audit", rows), [(2020, 3, 1, 2, 1, 1, 1, 1, 11.0, 1, 1)]
    )


def test_mart_reconciliation(run):
    rows = [
        award(1),
        award(2, dt_award=None),
        award(3, dt_award="1/1/17"),
        award(4, win_name=None),
    ]
    result = {row.mart: row[1:] for row in run("mart_reconciliation", rows).collect()}
    assert result["mart_vendor_concentration"] == (4, 1, 1, 1, 1, 1000.0, 3000.0)
    assert result["mart_monthly_trends"] == (4, 1, 1, 0, 2, 2000.0, 2000.0)


def test_award_winners(run):
    consortium = {
        "win_name": "Οδος ΑΕ--- . --- B-1 ",
        "win_country_code": "GR---FR---nan",
    }
    result = run("award_winners", [award(1, award_value_euro_fin_1=10, **consortium)])
    expected = [
        (1, 1, "Οδος ΑΕ", "οδοσαε", "GR", None, 5.0),
        (1, 3, "B-1", "b1", None, None, 5.0),
    ]
    assert_same_rows(result, expected)


def test_consortium_groups(run):
    winners = (
        ("C---B", "FR---FR"),
        ("B---Z", "FR---DE"),
        ("C---B", "FR---FR"),
        ("A---A", "FR---FR"),
    )
    result = run("consortium_groups", notices("win_name win_country_code", *winners))
    vendors = [("FR", "b", 2), ("FR", "c", 1), ("DE", "z", 1)]
    assert_same_rows(result, [(*vendor, "DE", "z", 3) for vendor in vendors])


def test_entity_resolution_links_fuzzy_names_and_national_ids_transitively(run):
    vendors = (
        ("Roadworks", None),
        ("Road work", "X1"),
        ("Roadwokrs", None),
        ("Former name", "X1"),
    )
    rows = notices("win_name win_nationalid", *vendors)
    assert_same_rows(
        run("vendor_name_matches", rows), [("FR", "roadwork", "roadworks", 1, 1)]
    )
    merged = [
        ("FR", key, "formername", 3) for key in ("roadworks", "roadwork", "formername")
    ]
    assert_same_rows(
        run("vendor_entities", rows), [*merged, ("FR", "roadwokrs", "roadwokrs", 1)]
    )
