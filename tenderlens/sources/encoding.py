"""Conversion to and from the export format that external warehouses expect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    StructField,
    StructType,
)

from tenderlens.functions.numbers import nan_to_null
from tenderlens.functions.text import quoted, yes_no_flag, yes_no_text


def encode_for_export(df: DataFrame) -> DataFrame:
    """Uppercase column names and convert booleans to Y/N, dates to ISO strings and NaN to null."""
    return df.select(
        *(_encode_field(field).alias(field.name.upper()) for field in df.schema)
    )


def decode_export(encoded_df: DataFrame, schema: StructType) -> DataFrame:
    """Reverse :func:`encode_for_export`, given the original schema."""
    return encoded_df.select(
        *(_decode_field(field).alias(field.name) for field in schema)
    )


def _encode_field(field: StructField) -> Column:
    column = F.col(quoted(field.name))
    match field.dataType:
        case BooleanType():
            return yes_no_text(column)
        case DateType():
            return column.cast("string")
        case DoubleType() | FloatType():
            return nan_to_null(column)
    return column


def _decode_field(field: StructField) -> Column:
    column = F.col(quoted(field.name.upper()))
    match field.dataType:
        case BooleanType():
            return yes_no_flag(column)
        case DateType():
            return F.to_date(column)
    return column
