"""Parse a CSV export into typed award rows, allowing headers to differ between files.

Spark's CSV reader applies one schema to all files by position. This module instead joins each
file's header to its records and resolves columns by name.
"""

import re
from collections.abc import Mapping, Sequence
from functools import cache, cached_property
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from tenderlens.functions.dates import parse_short_date
from tenderlens.functions.numbers import parse_number
from tenderlens.functions.text import quoted, sql_text
from tenderlens.operators.joins import broadcast_if_small
from tenderlens.operators.positions import with_dense_index
from tenderlens.operators.ranking import first_per_group
from tenderlens.schema import DATE_COLUMNS, SOURCE_COLUMNS, SOURCE_SCHEMA
from tenderlens.scratch import checkpoint_as_parquet
from tenderlens.sources.csv_records import read_files

# Missing-value markers written by pandas and spreadsheets. A token must match the whole field.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Parse outcomes for a data record. Only COMPLETE and SHORT produce a row.
COMPLETE = "complete"
SHORT = "short"
MALFORMED = "malformed"
EMPTY = "empty"

_FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
_QUOTED_FIELD_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)'
_SOURCE_TYPES = {field.name: field.dataType for field in SOURCE_SCHEMA}
_NUMERIC_COLUMNS = [
    name for name, dtype in _SOURCE_TYPES.items() if isinstance(dtype, NumericType)
]
_RESERVED_NAMES = ("", "record_id", "record_no", "record_text", "file_name", "row_no")


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Quotes are escaped by doubling, not by backslashes.

    A field is quoted only if it starts with a quote. Any text after the closing quote is kept.
    """

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        has_only_outer_quotes = field.endswith('"') & ~inner.contains('"')
        body, suffix = (
            F.regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
        )
        unescaped = F.concat(F.replace(body, F.lit('""'), F.lit('"')), suffix)
        unquoted = F.when(has_only_outer_quotes, inner).otherwise(unescaped)
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN)
    )
    unquoted_fields = F.when(record.contains('"'), F.transform(raw_fields, unquote))
    return unquoted_fields.otherwise(F.split(record, ","))


def extract_headers(records: DataFrame) -> DataFrame:
    """Return each file's header: file_name, header_id and the lowercase column names."""
    return first_per_group(records, ["file_name"], ["record_id"]).select(
        "file_name",
        F.col("record_id").alias("header_id"),
        split_fields(F.lower("record_text")).alias("names"),
    )


class CsvExport:
    """A CSV export whose records are parsed against their own file's header.

    Column names are case-insensitive, and duplicates resolve to the first match. Missing columns
    and fields are null. Empty records and records with extra fields produce no row.
    """

    def __init__(
        self,
        records: DataFrame,
        null_tokens: Sequence[str] = NULL_TOKENS,
        header_candidates: DataFrame | None = None,
        line_count: int | None = None,
    ):
        """``header_candidates`` is an optional subset of ``records`` containing every header."""
        self._records = records
        self._null_tokens = list(null_tokens)
        self._headers = broadcast_if_small(
            extract_headers(records if header_candidates is None else header_candidates)
        )
        self._line_count = line_count

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        null_tokens: Sequence[str] = NULL_TOKENS,
        in_parts: bool = False,
    ) -> "CsvExport":
        """Read an export from the CSV file or directory of files at ``path``."""
        files = read_files(spark, path, in_parts)
        return cls(files.records, null_tokens, files.leading, files.line_count)

    def file_names(self) -> DataFrame:
        return self._headers.select("file_name")

    def data_line_count(self) -> int | None:
        """Return the non-header line count from the initial scan, or None if there was no scan."""
        if self._line_count is None:
            return None
        header_lines = F.size(F.split(F.array_join("names", ""), "\n"))
        return self._line_count - (
            self._headers.agg(F.sum(header_lines)).first()[0] or 0
        )

    def columns(self) -> DataFrame:
        """Return each ``column_name`` with the number of files containing it (``file_count``)."""
        names_df = self._headers.select(
            F.explode(F.array_distinct("names")).alias("column_name")
        )
        return names_df.groupBy("column_name").agg(F.count("*").alias("file_count"))

    @cached_property
    def header_names(self) -> list[str]:
        """Distinct column names across all headers, collected only when needed for a schema."""
        return sorted(row.column_name for row in self.columns().collect())

    def column_types(
        self, extra_types: Mapping[str, DataType] | None
    ) -> dict[str, DataType]:
        """Return types for the source columns, then unknown columns (string unless declared)."""
        declared = {name.lower(): dtype for name, dtype in (extra_types or {}).items()}
        unknown = (name for name in self.header_names if name not in _SOURCE_TYPES)
        return _SOURCE_TYPES | {
            name: declared.get(name, StringType()) for name in unknown
        }

    def parsed_records(self, types: Mapping[str, DataType]) -> DataFrame:
        """Parse every data record into ``row_no`` (file order), ``file_name`` and typed columns.

        Also adds audit columns: ``_outcome`` is the parse outcome, ``_lines`` is the record's line
        count, and ``_malformed_text`` is the raw record if it has extra fields.
        """
        text = F.col("record_text")
        surplus = F.col("_surplus")
        outcome = (
            F.when(text == "", EMPTY)
            .when(surplus > 0, MALFORMED)
            .when(surplus < 0, SHORT)
        )
        newline_count = F.when(
            text.contains("\n"), F.regexp_count(text, F.lit("\n"))
        ).otherwise(0)
        return self._texts(list(types)).select(
            F.col("record_id").alias("row_no"),
            "file_name",
            *(_parse_column(name, dtype) for name, dtype in types.items()),
            outcome.otherwise(COMPLETE).alias("_outcome"),
            (newline_count + 1).alias("_lines"),
            F.when(surplus > 0, text).alias("_malformed_text"),
        )

    def award_rows(
        self, extra_types: Mapping[str, DataType] | None = None
    ) -> DataFrame:
        """Return rows with ``row_no`` (file order) and the columns from :meth:`column_types`."""
        return extract_data_rows(
            self.parsed_records(self.column_types(extra_types))
        ).drop("file_name")

    def numbered_rows(self) -> DataFrame:
        """Return typed source columns with ``file_name`` and a 1-based ``record_no`` per file."""
        df = checkpoint_as_parquet(
            extract_data_rows(self.parsed_records(_SOURCE_TYPES))
        )
        numbered_df = with_dense_index(df, "row_no", "record_no", within=["file_name"])
        return numbered_df.select("file_name", "record_no", *SOURCE_COLUMNS)

    def cells(self) -> DataFrame:
        """Unpivot records to one (``column_name``, ``text``) row per parsed, non-null field."""
        first_matches = F.transform(
            "names",
            lambda name, index: F.when(
                F.array_position("names", name) == index + 1, name
            ),
        )
        cell = F.arrays_zip(
            F.col("bound").alias("column_name"), F.col("fields").alias("text")
        )
        return (
            self._with_layout(first_matches.alias("bound"))
            .where("_surplus <= 0")
            .select(F.inline(cell))
            .where(
                F.col("column_name").isNotNull()
                & ~F.col("text").isin(self._null_tokens)
            )
        )

    def problems(self) -> DataFrame:
        """Return one row per parse error: a wrong field count, or an invalid number or date."""
        text_df = self._texts([*_NUMERIC_COLUMNS, *DATE_COLUMNS]).where(
            F.col("record_text") != ""
        )
        errors_df = text_df.select(
            "record_id", "file_name", _parse_errors().alias("found")
        )
        # With plain inline, Spark adds an empty-array filter that parses every record twice.
        exploded_df = errors_df.select(
            "record_id", "file_name", F.inline_outer("found")
        )
        return exploded_df.where(F.col("problem").isNotNull())

    def _with_layout(self, header_expr: Column) -> DataFrame:
        """Return data records with ``fields``, ``_surplus`` and their file's ``header_expr``."""
        column_count = F.size("names").alias("width")
        layouts = self._headers.select(
            "file_name", "header_id", column_count, header_expr
        )
        return (
            self._records.withColumn("fields", split_fields(F.col("record_text")))
            .join(layouts, "file_name")
            .where(F.col("record_id") != F.col("header_id"))
            .withColumn("_surplus", F.size("fields") - F.col("width"))
        )

    def _texts(self, columns: Sequence[str]) -> DataFrame:
        """Return data records with ``_surplus`` and the requested columns as strings."""
        requested = F.lit(list(columns)).cast("array<string>")
        positions = F.transform(
            requested, lambda name: F.array_position("names", name) - 1
        )
        tokens = ", ".join(map(sql_text, self._null_tokens)) or "NULL"

        def build_field_expr(index: int, name: str) -> str:
            field = f"get(fields, places[{index}])"
            return f"if({field} IN ({tokens}), NULL, {field}) AS {quoted(escape_column_name(name))}"

        joined_df = self._with_layout(positions.cast("array<int>").alias("places"))
        exprs = starmap(build_field_expr, enumerate(columns))
        return joined_df.selectExpr(
            "record_id", "file_name", "record_text", "_surplus", *exprs
        )


def extract_data_rows(parsed_records: DataFrame) -> DataFrame:
    """Keep complete and short rows from :meth:`CsvExport.parsed_records` and drop audit columns."""
    valid_df = parsed_records.where(F.col("_outcome").isin(COMPLETE, SHORT))
    return valid_df.drop("_outcome", "_lines", "_malformed_text")


def escape_column_name(name: str) -> str:
    """Prefix a column name that could collide with an internal or already escaped column."""
    base_name = re.sub("^(source_)*", "", name)
    return (
        f"source_{name}"
        if base_name in _RESERVED_NAMES or base_name.startswith("_")
        else name
    )


@cache
def _parse_column(name: str, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, returning null for unparseable values."""
    text = F.col(quoted(escape_column_name(name)))
    if isinstance(data_type, StringType):
        return text
    is_numeric = isinstance(data_type, NumericType)
    parsed = parse_number(text, data_type) if is_numeric else text.try_cast(data_type)
    return parsed.alias(escape_column_name(name))


@cache
def _parse_errors() -> Column:
    """Return an array of a record's parse errors. Records with extra fields skip value checks."""
    surplus = F.col("_surplus")

    def error_when(condition: Column, error_type: str, column: str = "") -> Column:
        details = F.struct(
            F.lit(error_type).alias("problem"),
            F.lit(column).alias("column_name"),
            F.col(column or "record_text").alias("raw_text"),
        )
        return F.when(condition, details)

    def check_parsed(name: str, parsed: Column, error_type: str) -> Column:
        return error_when(
            (surplus <= 0) & F.isnotnull(name) & F.isnull(parsed), error_type, name
        )

    errors = F.array(
        error_when(surplus > 0, "surplus_fields"),
        error_when(surplus < 0, "missing_fields"),
        *(
            check_parsed(n, _parse_column(n, _SOURCE_TYPES[n]), "bad_number")
            for n in _NUMERIC_COLUMNS
        ),
        *(
            check_parsed(name, parse_short_date(F.col(name)), "bad_date")
            for name in DATE_COLUMNS
        ),
    )
    return F.array_compact(errors)
