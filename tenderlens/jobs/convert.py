"""Convert a CSV export with an unknown schema to Parquet, inferring its column types."""

import logging
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, NumericType, StringType

from tenderlens.functions.numbers import is_number_text
from tenderlens.functions.text import quoted
from tenderlens.operators.joins import merge_summaries
from tenderlens.scratch import checkpoint
from tenderlens.sources.csv_export import (
    CsvExport,
    extract_data_rows,
    escape_column_name,
)
from tenderlens.sources.parquet import write_parquet

logger = logging.getLogger(__name__)

_SIGNED_DIGITS = r"\A *[+-]?[0-9]++ *\z"


def convert_export(
    export: CsvExport,
    output_path: str,
    declared_types: Mapping[str, DataType] | None = None,
) -> DataFrame:
    """Write all rows and named columns to ``output_path``, and return a profile of each column.

    Types are inferred from a full scan, not a sample: bigint if all values are in-range integer
    literals, else double if all are numeric, else string. Empty columns default to double.
    ``declared_types`` overrides inferred types. The profile includes each column's type, file
    count, counts of populated, missing and numeric values, and finite minimum and maximum.
    """
    text = F.col("text")
    is_integer = text.rlike(_SIGNED_DIGITS) & text.try_cast("bigint").isNotNull()
    cells_by_column = export.cells().groupBy("column_name")
    cell_counts_df = cells_by_column.agg(
        F.count("*").alias("filled_count"),
        F.count_if(is_number_text(text)).alias("number_count"),
        F.count_if(is_integer).alias("integer_count"),
    )
    counts_df = merge_summaries(
        [export.columns(), cell_counts_df], ["column_name"]
    ).fillna(0)
    counts_df = checkpoint(counts_df.filter(F.col("column_name") != ""))

    # Building the output schema collects only one row per column to the driver.
    overrides = {name.lower(): dtype for name, dtype in (declared_types or {}).items()}
    column_types = {
        name: overrides.get(name)
        or _infer_column_type(filled_count, number_count, integer_count)
        for name, _, filled_count, number_count, integer_count in sorted(
            counts_df.collect()
        )
    }
    write_result = write_parquet(
        extract_data_rows(export.parsed_records(column_types)), output_path
    )
    logger.info("Converted the export to %s", write_result)

    ranges_df = _summarise_columns(
        write_result.read(counts_df.sparkSession), column_types
    )
    return counts_df.join(ranges_df, "column_name").select(
        "column_name",
        "data_type",
        "file_count",
        "filled_count",
        (write_result.rows - F.col("filled_count")).alias("missing_count"),
        "number_count",
        "min_value",
        "max_value",
    )


def _infer_column_type(
    filled_count: int, number_count: int, integer_count: int
) -> DataType:
    if 0 < filled_count == integer_count:
        return LongType()
    return DoubleType() if filled_count == number_count else StringType()


def _summarise_columns(
    df: DataFrame, column_types: Mapping[str, DataType]
) -> DataFrame:
    def summarise_column(name: str, dtype: DataType) -> Column:
        column = (
            F.col(quoted(escape_column_name(name)))
            if isinstance(dtype, NumericType)
            else F.lit(None)
        )
        finite = F.when(F.abs(column.cast("double")) < math.inf, column.cast("double"))
        return F.struct(
            F.lit(name), F.lit(dtype.simpleString()), F.min(finite), F.max(finite)
        )

    schema = "struct<column_name string, data_type string, min_value double, max_value double>"
    summaries = F.array(
        *(summarise_column(name, dtype) for name, dtype in column_types.items())
    )
    return df.agg(summaries.cast(f"array<{schema}>").alias("all")).select(
        F.inline("all")
    )
