"""Synthetic edge-case dataset for the tests.

Values are sampled from small pools, so ties, nulls and duplicates are common. The data is
skewed: one notice accounts for a third of the rows.
"""

import csv
import math
import random
from datetime import timedelta
from pathlib import Path

from tenderlens.schema import SOURCE_COLUMNS, VALUE_CAP_EUR
from tests import builders

SKEWED_NOTICE_ID = 7

_AMOUNTS = [
    None,
    math.nan,
    -5.0,
    0.0,
    0.01,
    49_999.99,
    *[5e4] * 3,
    5e5,
    5e6,
    VALUE_CAP_EUR,
    1e13,
]
_DATES = [
    "1/2/20",
    "01/02/20",
    "30/04/20",
    "1/5/20",
    "31/12/23",
    "01/01/18",
    "15/06/21",
] * 2
_BAD_DATES = [
    None,
    "",
    "31/02/20",
    "01/01/69",
    "01/01/68",
    "22/12/2017",
    " 1/2/20",
    "1/2/20\n",
]
_NAMES = [
    None,
    "",
    " ",
    "---",
    "Alpha Works SA",
    "ALPHA WORKS S.A.",
    "Alpha Work SA",
    "Alpha Wokrs SA",
    "Beta\N{NO-BREAK SPACE}Holding---Alpha Works SA",
    "Beta Holding--- . ---Gamma----Delta",
    "Gamma---Gamma",
    "İSTANBUL Straße A.Ş.",
    "Жилстрой ЕООД",
    "Жилстрои ЕООД---Épsilon \N{DESERET CAPITAL LETTER LONG I}²",
    'Zeta, "Z" \\ & Co\nBranch',
]
VALUES_BY_COLUMN = {
    "year": [None, 2018, 2019, 2020, 2021, 2022, 2023],
    "dt_dispatch": _DATES + _BAD_DATES,
    "dt_award": _DATES + _BAD_DATES,
    "cancelled": [None, 0, 0, 0, 1, 2],
    "cae_name": [None, "", "Town A", "Town A", "Town A", "town a", 'Port "B",\r\nDock'],
    "iso_country_code": [None, "", "FR", "FR", "FR", "fr", "DE"],
    "cae_type": [None, "1", "R"],
    "type_of_contract": [None, "W", "S"],
    "b_fra_agreement": [None, "Y", "N", "y"],
    "cpv": [None, 5, -(2**63), 3300000, 45000000, 45000000, 45000000, 72300000],
    "value_euro": _AMOUNTS,
    "value_euro_fin_2": [*_AMOUNTS, -0.0],
    "top_type": [None, "OPE", "ope", "OPE ", "AWP", "AWP", "NOC", "RES", "COD", "ZZZ"],
    "crit_code": [None, "L", "M", "NA"],
    "id_award": [None, "", "1", "01"],
    "win_name": _NAMES + ["Alpha Works SA"] * 8,
    "win_nationalid": [None] * 24 + ["X1", " X1 ---X2", "nan---X3"],
    "win_country_code": [
        None,
        "",
        "FR",
        "FR",
        "\tFR ---FR---FR---DE",
        "---PT",
        "nan---PT",
        "fr",
    ],
    "b_contractor_sme": [None, "Y", "N", "Y---N", "yes"],
    "number_offers": [None, math.nan, -3.0, 0.0, 0.5, 1.0, 1.0, 5.0, 6.0, 10.0, 999.0],
    "award_est_value_euro": _AMOUNTS,
    "award_value_euro": _AMOUNTS,
    "award_value_euro_fin_1": _AMOUNTS[:-1],
}


def write(directory: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    log_entries = [
        {"load_id": 9, "loaded_at": builders.FIRST_DELIVERY},
        {
            "load_id": 4,
            "loaded_at": builders.FIRST_DELIVERY,
            "source_file": "batch_no=1",
        },
    ]
    return builders.write_data_folder(
        directory,
        award_rows=_generate_award_rows(rng),
        award_updates=_generate_award_updates(rng),
        export_records=_generate_export_records(rng),
        load_log=log_entries,
    )


def _generate_row(rng: random.Random, num_notices: int) -> dict:
    notice_id = rng.choices(
        [SKEWED_NOTICE_ID, None, rng.randrange(num_notices)], [10, 1, 19]
    )[0]
    return {"id_notice_can": notice_id} | {
        name: rng.choice(pool) for name, pool in VALUES_BY_COLUMN.items()
    }


def _generate_award_rows(rng: random.Random) -> list[dict]:
    rows = [_generate_row(rng, 900) for _ in range(800)]
    rows += [dict(row) for row in rng.choices(rows[:10], k=25)]
    rows += [builders.award(notice_id) for notice_id in (1001, 1002, 1003)]
    rows.append(builders.award(1004, year=1999, cancelled=1))
    row_numbers = [-(2**62), 2**62, *rng.sample(range(-500, 3000), len(rows) - 2)]
    return [
        {"row_no": row_no} | row for row_no, row in zip(row_numbers, rows, strict=True)
    ]


def _generate_award_updates(rng: random.Random) -> list[dict]:
    rows = []
    for update_no in rng.sample(range(1000), 300):
        received_at = builders.FIRST_DELIVERY + timedelta(hours=rng.randrange(120))
        metadata = {"update_no": update_no, "batch_no": rng.choice([1, 2, 5, 10])}
        rows.append(metadata | {"received_at": received_at} | _generate_row(rng, 90))
    rows += [
        builders.update(1001, 5, 1001),
        builders.update(1002, 10, 2000, year=2024, award_value_euro_fin_1=1e12),
        builders.update(1003, 11, 1002, cancelled=1),
        builders.update(1004, 11, 2001, cancelled=1),
    ]
    return rng.sample(rows + rows[-40:] + rows[-10:], len(rows) + 50)


def _generate_export_records(rng: random.Random) -> list[dict]:
    numbers = [
        "2020.0",
        " 2021 ",
        "02020",
        "2.02e3",
        "2020.5",
        "1e30",
        "12 500,00",
        "NULL",
        "0x10",
    ]
    headers = {
        "b.csv": [name.upper() for name in SOURCE_COLUMNS],
        "a b+.csv": ["TITLE", *reversed(SOURCE_COLUMNS), "Year"],
        "B.csv": ["CPV", " YEAR", "Id_Notice_Can"],
    }
    records = [("only header.csv", "YEAR,TOP_TYPE")]
    for (name, header), quoting in zip(
        headers.items(), [csv.QUOTE_MINIMAL, csv.QUOTE_ALL] * 2
    ):
        records.append((name, builders.csv_record(header, quoting)))
        for _ in range(60):
            row = _generate_row(rng, 90) | {"title": "one\n\ntwo"}
            row[rng.choice(["cpv", "value_euro", "cancelled"])] = rng.choice(numbers)
            fields = [row.get(column.lower()) for column in header]
            variants = [fields] * 9 + [fields[:-2], fields + [None], []]
            records.append((name, builders.csv_record(rng.choice(variants), quoting)))
    return [
        {"record_id": 3 * index, "file_name": name, "record_text": text}
        for index, (name, text) in enumerate(records)
    ][::-1]
