"""Exact column profiles. Each profile shares its table scans across the columns it covers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.numbers import percent, ratio
from tenderlens.functions.text import quoted
from tenderlens.operators.joins import union_by_name
from tenderlens.operators.quantiles import exact_quantiles
from tenderlens.operators.ranking import descending_order, top_k_per_group
from tenderlens.plans.cleaning import nans_to_nulls
from tenderlens.scratch import checkpoint

VALUE_COLUMNS = (
    "value_euro",
    "value_euro_fin_1",
    "value_euro_fin_2",
    "award_value_euro",
    "award_value_euro_fin_1",
    "award_est_value_euro",
)
CATEGORICAL_COLUMNS = (
    "year",
    "top_type",
    "type_of_contract",
    "iso_country_code",
    "cae_type",
    "b_fra_agreement",
    "b_contractor_sme",
    "crit_code",
)
SAMPLE_SIZES = {"dt_dispatch": 5, "dt_award": 5, "cpv": 10}

NON_NULL_COUNT_SQL = "count({0})"

# Columns with at least this percentage of missing values are too sparse to keep.
HIGH_MISSING_PCT = 70


def profiled_columns(raw: DataFrame) -> list[str]:
    """List all source columns of the export, including unrecognized ones."""
    return [name for name in raw.columns if name != "row_no"]


def aggregate_per_column(raw: DataFrame, **metrics: str) -> DataFrame:
    """Return one row per profiled column: position, name, type, table row count and ``metrics``.

    Each metric is a SQL aggregate template with ``{0}`` as the column placeholder.
    """
    names = profiled_columns(raw)
    types = dict(raw.dtypes)
    metrics_template = ", ".join(
        f"{aggregate} AS {alias}" for alias, aggregate in metrics.items()
    )
    structs_sql = ", ".join(
        f"struct({metrics_template.format(quoted(name))})" for name in names
    )
    summary = nans_to_nulls(raw).selectExpr(
        f"array({structs_sql}) AS profiles", "count(*) AS row_count"
    )
    return summary.select(F.posexplode("profiles"), "row_count").select(
        (F.col("pos") + 1).alias("column_position"),
        F.lit(names)[F.col("pos")].alias("column_name"),
        F.lit([types[name] for name in names])[F.col("pos")].alias("data_type"),
        "row_count",
        "col.*",
    )


def head(raw: DataFrame, num_rows: int = 1000) -> DataFrame:
    """Return the first ``num_rows`` rows in file order.

    The cutoff row number is computed first, so that the full-width scan can skip later rows.
    """
    max_row_no = (
        raw.select("row_no")
        .orderBy("row_no")
        .limit(num_rows)
        .agg(F.max("row_no"))
        .first()[0]
    )
    return (
        nans_to_nulls(raw.filter(F.col("row_no") <= F.lit(max_row_no)))
        .orderBy("row_no")
        .limit(num_rows)
    )


def schema_profile(raw: DataFrame) -> DataFrame:
    """Return the table's shape and each column's data type and non-null count."""
    return aggregate_per_column(raw, filled_count=NON_NULL_COUNT_SQL).select(
        "column_position",
        "column_name",
        "data_type",
        "row_count",
        F.lit(len(profiled_columns(raw))).alias("column_count"),
        "filled_count",
    )


def missingness(raw: DataFrame) -> DataFrame:
    """Count missing values per column, highest first. Blank strings do not count as missing."""
    missing_count = F.col("row_count") - F.col("filled")
    missing_pct = F.coalesce(
        F.bround(percent(missing_count, F.col("row_count")), 2), F.lit(0.0)
    )
    report = aggregate_per_column(raw, filled=NON_NULL_COUNT_SQL).select(
        "column_name",
        "data_type",
        missing_count.alias("missing_count"),
        missing_pct.alias("missing_pct"),
    )
    return report.orderBy(*descending_order(F.col("missing_count"), ["column_name"]))


def missingness_tiers(
    report: DataFrame, high_pct: float = HIGH_MISSING_PCT
) -> DataFrame:
    """Assign each column a missingness tier: high (drop), medium (monitor) or complete."""
    missing_pct = F.col("missing_pct")
    tier = (
        F.when(missing_pct >= high_pct, "high")
        .when(missing_pct == 0, "complete")
        .otherwise("medium")
    )
    return (
        report.withColumn("tier", tier)
        .withColumn("tier_size", F.count("*").over(Window.partitionBy("tier")))
        .orderBy(*descending_order(F.col("missing_count"), ["column_name"]))
    )


def numeric_profile(
    raw: DataFrame, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Compute the coverage, exact median, mean and maximum of numeric columns."""
    numeric_df = raw.select(*columns)
    summary = aggregate_per_column(
        numeric_df,
        filled_count=NON_NULL_COUNT_SQL,
        mean_value="avg({0})",
        max_value="max({0})",
    )
    unpivoted = nans_to_nulls(numeric_df).unpivot(
        [], list(columns), "column_name", "value"
    )
    medians = exact_quantiles(
        unpivoted, ["column_name"], "value", {"median_value": 0.5}
    )
    # Safe to broadcast: both sides have at most one row per profiled column.
    return summary.join(F.broadcast(medians), "column_name", "left").select(
        "column_name",
        "filled_count",
        percent(F.col("filled_count"), F.col("row_count")).alias("coverage_pct"),
        "median_value",
        "mean_value",
        "max_value",
    )


def frequencies(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per column value, including nulls, as (column_name, value_text, row_count)."""
    string_df = raw.select(*(F.col(name).cast("string") for name in columns))
    unpivoted = string_df.unpivot([], list(columns), "column_name", "value_text")
    return unpivoted.groupBy("column_name", "value_text").agg(
        F.count("*").alias("row_count")
    )


def _top_k_values(counts: DataFrame, k: int) -> DataFrame:
    non_null = counts.filter(F.col("value_text").isNotNull())
    sort_order = descending_order(F.col("row_count"), ["value_text"])
    ranked = top_k_per_group(non_null, ["column_name"], sort_order, k, "value_rank")
    return ranked.select("column_name", "value_rank", "value_text", "row_count")


def categorical_profile(
    raw: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS, k: int = 5
) -> DataFrame:
    """Return each column's ``k`` most frequent values and its distinct count."""
    counts = checkpoint(frequencies(raw, columns))
    column_stats = counts.groupBy("column_name").agg(
        F.sum("row_count").alias("all_rows"),
        F.count("value_text").alias("distinct_count"),
    )
    top_values = _top_k_values(counts, k)
    return top_values.join(F.broadcast(column_stats), "column_name").select(
        *top_values.columns,
        percent(F.col("row_count"), F.col("all_rows")).alias("pct_of_rows"),
        "distinct_count",
    )


def value_counts(
    raw: DataFrame,
    columns: Sequence[str] = ("win_country_code", "win_name"),
    k: int = 10,
) -> DataFrame:
    """Count rows for each column's top ``k`` values and for all years, ranked in year order."""
    year_window = Window.partitionBy("column_name").orderBy(
        F.col("value_text").cast("int")
    )
    year_counts = frequencies(raw, ["year"]).filter(F.col("value_text").isNotNull())
    year_counts = year_counts.withColumn("value_rank", F.row_number().over(year_window))
    return _top_k_values(frequencies(raw, columns), k).unionByName(year_counts)


def column_cardinality(
    raw: DataFrame, columns: Sequence[str] = ("cpv", "win_name")
) -> DataFrame:
    """Return exact distinct and missing value counts for each column."""
    missing_count = F.col("row_count") - F.col("filled")
    counts = aggregate_per_column(
        raw.select(*columns),
        distinct_count="count(DISTINCT {0})",
        filled=NON_NULL_COUNT_SQL,
    )
    return counts.select(
        "column_name",
        "distinct_count",
        missing_count.alias("missing_count"),
        percent(missing_count, F.col("row_count")).alias("missing_pct"),
    )


def sample_values(
    raw: DataFrame, sample_sizes: Mapping[str, int] = SAMPLE_SIZES
) -> DataFrame:
    """Return the given columns' first non-null values in file order, to inspect their format."""
    samples = union_by_name(
        raw.filter(F.col(name).isNotNull())
        .orderBy("row_no")
        .limit(size)
        .select("row_no", F.col(name).cast("string").alias("value_text"))
        .withColumn("column_name", F.lit(name))
        for name, size in sample_sizes.items()
    )
    sample_no = F.row_number().over(Window.partitionBy("column_name").orderBy("row_no"))
    return samples.select("column_name", sample_no.alias("sample_no"), "value_text")


def duplication_profile(raw: DataFrame) -> DataFrame:
    """Compare the total row count with the distinct notice and award counts."""
    counts = raw.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("id_notice_can").alias("unique_notices"),
        F.count_distinct("id_award").alias("unique_awards"),
    )
    rows_per_notice = ratio(F.col("total_rows"), F.col("unique_notices"))
    return counts.withColumn("avg_rows_per_notice", rows_per_notice)
