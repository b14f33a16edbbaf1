"""Small synthetic corpora for tests."""

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two  WORDS\n",
    "no\N{NO-BREAK SPACE}break\x1cor\x85cut ÉÉ éé 😀 \x00",
]

# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "_work",
    "_WORK_",
    "count",
    "label",
    "features",
    "row",
    "weight",
    "draw",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(rng: Random, n_words: int, syllables: str = "ka lo mi ne su ta ri po") -> str:
    """Generate random text in which short words repeat often and long words rarely."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", enumerate(texts)).repartition(3)


def with_clashing_columns(df: DataFrame, output_cols: Sequence[str] = ()) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, *output_cols], F.lit("mine"))
    )


def assert_input_columns_preserved(result: DataFrame) -> None:
    assert len(set(result.columns)) == len(result.columns)
    assert {
        row[name] for row in result.collect() for name in INTERNAL_COLUMN_NAMES
    } == {"mine"}
