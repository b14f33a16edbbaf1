"""Builders for small synthetic test inputs. Columns omitted from a row are null."""

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderlens import schema

SCHEMAS = {
    "award_rows": schema.AWARD_ROWS_SCHEMA,
    "award_updates": schema.AWARD_UPDATES_SCHEMA,
    "export_records": schema.RECORDS_SCHEMA,
    "load_log": schema.LOAD_LOG_SCHEMA,
}
FIRST_DELIVERY = datetime(2023, 10, 30, tzinfo=timezone.utc)

# Defaults for a row that passes every check and is included in every mart.
DEFAULT_AWARD = {
    "year": 2020,
    "iso_country_code": "FR",
    "cae_name": "Town of Example",
    "top_type": "OPE",
    "cpv": 45000000,
    "value_euro_fin_2": 1000.0,
    "win_name": "Alpha",
    "win_country_code": "FR",
    "dt_award": "15/03/20",
}


def arrow(rows: Iterable[dict], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as 'id bigint, name string'."""
    struct = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        arrow((dict(zip(struct.names, row)) for row in rows), struct)
    )


def award(notice: int | None, **fields) -> dict:
    return DEFAULT_AWARD | {"id_notice_can": notice} | fields


def update(update_no: int, batch_no: int, notice: int | None, **fields) -> dict:
    received_at = FIRST_DELIVERY + timedelta(weeks=batch_no - 1)
    metadata = {
        "update_no": update_no,
        "batch_no": batch_no,
        "received_at": received_at,
    }
    return metadata | award(notice, **fields)


def with_row_numbers(rows: Iterable[dict]) -> list[dict]:
    return [{"row_no": row_no} | row for row_no, row in enumerate(rows, start=1)]


def awards(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        arrow(with_row_numbers(rows), schema.AWARD_ROWS_SCHEMA)
    )


def updates(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(arrow(rows, schema.AWARD_UPDATES_SCHEMA))


def csv_record(fields: Iterable, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def write_csv(path: Path, *rows: dict) -> str:
    """Write rows as an export-style CSV with upper-case headers and return its directory."""
    names = list(dict.fromkeys(name for row in rows for name in row))
    records = [
        map(str.upper, names),
        *([row.get(name) for name in names] for row in rows),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(csv_record(fields) + "\n" for fields in records), encoding="utf-8"
    )
    return str(path.parent)


def write_data_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the four input tables as Parquet. Omitted tables are written empty."""
    for name, spark_schema in SCHEMAS.items():
        pq.write_table(
            arrow(tables.get(name, ()), spark_schema), folder / f"{name}.parquet"
        )
    return str(folder)
