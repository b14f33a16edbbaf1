"""Join helpers for enriching rows with per-group aggregates."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tenderlens.functions.text import quoted
from tenderlens.scratch import checkpoint
from tenderlens.session import MAX_BROADCAST_BYTES, get_size_limit


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` and add a broadcast hint if its estimated size is within the limit.

    Choosing a broadcast before the join starts avoids shuffling the other side. Larger tables
    fall back to a shuffle join. The checkpoint makes them a plain scan rather than the output of
    an aggregation, which adaptive query execution requires to split a skewed key across tasks.
    """
    max_bytes = get_size_limit(table.sparkSession, MAX_BROADCAST_BYTES)
    row_size_sql = " + ".join(
        _estimated_size_sql(quoted(field.name), field.dataType)
        for field in table.schema
    )
    # Avoid Observation here: it leaves the session unable to serialise Spark ML models.
    observed_df = table.observe("size", F.expr(f"coalesce(sum({row_size_sql}), 0)"))
    checkpointed_df = checkpoint(observed_df)
    table_bytes = (
        observed_df._jdf.queryExecution().observedMetrics().apply("size").getLong(0)
    )
    return F.broadcast(checkpointed_df) if table_bytes <= max_bytes else checkpointed_df


def _estimated_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's in-memory size: 8 bytes plus any variable-length data."""
    match data_type:
        case StructType():
            field_sizes = (
                _estimated_size_sql(f"{expr}.{quoted(f.name)}", f.dataType)
                for f in data_type
            )
            return " + ".join(["8", *field_sizes])
        case StringType() | BinaryType():
            return f"8 + coalesce(octet_length({expr}), 0)"
        case ArrayType() | MapType():
            return f"8 + coalesce(octet_length(to_json({expr})) + 8 * size({expr}), 0)"
    return "8"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so null keys match as they do in a group-by."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(summaries: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge summaries that have disjoint measure columns and at most one row per key each.

    Equivalent to a null-safe full outer join. ``keys`` may be empty.
    """
    union_df = union_by_name(summaries)
    measure_cols = [name for name in union_df.columns if name not in keys]
    return union_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in measure_cols)
    )
