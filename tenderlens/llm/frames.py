"""DataFrame helpers for adding result columns alongside input columns, and for seeded sampling."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.scratch import checkpoint

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any with the same names."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def filter_preserving_columns(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows selected by ``filter_fn`` with their original columns and values."""
    temp_col = unused_column_name(docs)
    return filter_fn(docs.withColumn(temp_col, F.struct("*"))).select(f"{temp_col}.*")


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    alias: str,
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df`` as a single struct column named ``alias``.

    ``join_keys`` maps lookup columns to the expressions over ``df`` that they must equal.
    The comparison is null-safe.
    """
    conditions = [
        F.col(alias)[column].eqNullSafe(expr) for column, expr in join_keys.items()
    ]
    return df.join(lookup_df.select(F.struct("*").alias(alias)), conditions, how)


def deterministic_uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1) that depends only on the arguments.

    Unlike ``rand``, it is stable across retries and repartitioning. Different salts give
    independent values, so sampling in one stage does not bias the next.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(salt), *key_cols), 12)
    return (bits + 0.5) / float(2**52)


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, total_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` out of ``total_rows`` using a seeded hash of ``key``.

    The pre-filter limits the combined output of all tasks to slightly more than ``max_rows``.
    """
    rand = deterministic_uniform(seed, "sample", key)
    return (
        df.filter(rand * total_rows < 1.1 * max_rows + 100)
        .orderBy(rand, key)
        .limit(max_rows)
    )


def sample_labels(
    labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` of ``doc_id`` and a boolean ``label``, with a broadcast hint.

    Rows with a null ID or label are ignored, as are IDs with conflicting labels.
    """
    label = F.col(label_col).cast("boolean")
    valid_df = checkpoint(
        labels.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )
    return F.broadcast(
        checkpoint(bounded_sample(valid_df, "doc_id", max_rows, valid_df.count(), seed))
    )
