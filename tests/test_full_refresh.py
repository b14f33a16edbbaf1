"""End-to-end refresh from CSV to reports, checking ten synthetic rows against hand calculations."""

import pytest

from tenderlens.jobs import build, refresh
from tenderlens.quality.checks import ValidationError
from tenderlens.sources.load_log import LoadLog
from tests.builders import award, write_csv

COLUMNS = (
    "id_notice_can year cancelled dt_award iso_country_code top_type cpv value_euro_fin_2 "
    "win_name win_country_code b_contractor_sme number_offers"
).split()
ROWS = [
    (1, 2020, 0, "15/03/20", "FR", "OPE", "45000000", 1e7, "Alpha", "FR---FR", "Y", 1),
    (1, 2020, 0, "16/03/20", "FR", "OPE", "45000000", 1e7, "Beta", "DE", "N", 4),
    (2, 2020, None, "1/4/20", "FR", "OPE", "45200000", 3e7, "Alpha", "FR", "N", 5),
    (3, 2020, 0, "20/05/20", "FR", "AWP", "72300000", 1e13, "Beta", "DE", "Y---N", 0),
    (4, 2020, 1, "01/06/20", "DE", "RES", "33100000", 5e7, "Alpha", "FR", "N", 6),
    (4, 2020, 0, "01/06/20", "DE", "RES", "33100000", 5e7, "Gamma", "PT", "Y", 10),
    (5, 2020, 0, "30/12/19", "DE", "OPE", "03300000", 0, "Gamma", "PT", "Y", 11),
    (6, 2018, 0, "22/12/17", "PL", "OPE", "45000000", 49999, "Delta", "PL", "Y", 2),
    (7, 2022, 0, "31/02/22", "PL", "COD", "15000000", 50000, "Delta", "PL", "N", None),
    (8, 2022, 0, "10/10/20", "PL", None, "90000000", -5, None, None, None, 3),
]
REPORTS = {
    # France's average is the mean of two mart rows; the mean over its notices is 47,963,996.
    "spend_by_country": [
        ("FR", 3, 0.14, 61945995, 74.21),
        ("DE", 2, 0.05, 50000000, 25.79),
        ("PL", 1, None, None, None),
    ],
    "sme_rate_by_year": [
        (2019, "covid", 1, 1, 0, 100.0),
        (2020, "covid", 4, 2, 1, 66.67),
        (2020, "post_covid", 1, 0, 0, None),
    ],
    "procedure_share_by_year": [
        (2019, "open", 1, 100.0),
        (2020, "open", 2, 40.0),
        (2020, "direct", 1, 20.0),
        (2020, "other", 1, 20.0),
        (2020, "restricted", 1, 20.0),
    ],
    # Gamma's second contract has no value, so it is excluded from the count.
    "top_vendors": [
        ("Beta", "DE", 1, 103.89, 53.5824),
        ("Gamma", "PT", 1, 50.0, 25.7876),
        ("Alpha", "FR", 2, 40.0, 20.63),
    ],
}


def test_full_refresh_recovers_after_interruption(warehouse, tmp_path, monkeypatch):
    rows = [dict(zip(COLUMNS, row, strict=True)) for row in ROWS]
    write_csv(tmp_path / "export" / "1.csv", rows[0])
    reversed_column_rows = (dict(reversed(row.items())) for row in rows[1:])
    export_dir = write_csv(tmp_path / "export" / "2.csv", *reversed_column_rows)
    output_dir = str(tmp_path / "output")

    def interrupt(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(build, "build_marts", interrupt)
        refresh.full_refresh(export_dir, output_dir, warehouse)
    result = refresh.full_refresh(export_dir, output_dir, warehouse)

    assert {
        name: report.collect() for name, report in result.reports.items()
    } == REPORTS
    assert (result.cleaning.rows_read, result.cleaning.rows_removed) == (10, 1)
    assert (result.load.load_id, result.load.rows_loaded) == (2, 9)
    assert [test.status for test in result.source_tests] == [
        "pass",
        "pass",
        "pass",
        "warn",
    ]
    assert result.digest().count() == 14
    models = build.describe_models(warehouse).collect()
    assert [model.row_count for model in models] == [9, 8, 8, 5, 6, 5, 5, 4]
    catalog = warehouse.spark.catalog
    assert [table.tableType for table in catalog.listTables(warehouse.staging)] == [
        "VIEW"
    ] * 3
    assert [table.tableType for table in catalog.listTables(warehouse.marts)] == [
        "EXTERNAL"
    ] * 5


@pytest.mark.parametrize(
    "row, reason",
    [(award(1, year=2024), "year_range"), ({"year": 2020}, "id_notice_can")],
)
def test_validation_failure_stops_downstream_stages(warehouse, tmp_path, row, reason):
    export_dir = write_csv(tmp_path / "export" / "1.csv", row)
    with pytest.raises(ValidationError, match=reason):
        refresh.full_refresh(export_dir, str(tmp_path / "output"), warehouse)
    assert not (tmp_path / "output").exists()
    assert not warehouse.raw_table().attach()
    assert LoadLog.of(warehouse).read().isEmpty()
