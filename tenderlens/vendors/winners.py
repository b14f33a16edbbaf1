"""Split each award's delimited winner fields into individual firms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.numbers import capped_value
from tenderlens.functions.text import MISSING_VALUE_TOKEN, split_values, name_key, strip
from tenderlens.plans.cleaning import filter_cancelled
from tenderlens.schema import VALUE_CAP_EUR

# Key columns of a name spelling. These identify a firm before entity resolution.
SPELLING_KEYS = ("member_country", "name_key")

_WINNER_FIELDS = ("win_name", "win_country_code", "win_nationalid")


def award_winners(raw: DataFrame) -> DataFrame:
    """Return one row per uncancelled award and winner, with an equal share of the lot's value.

    Names, countries and national IDs are matched by position in the delimited fields. A name
    without a letter or digit is dropped, but still counts towards the member numbering.
    """
    return _explode_winners(_awards_with_winners(raw))


def winner_totals(raw: DataFrame) -> DataFrame:
    """Aggregate awards with identical winner fields and return the winners that have a country.

    The same fields recur on many awards, so far fewer names have to be normalised and shuffled.
    ``row_no`` is the group's minimum, and ``share_eur`` is the winner's share of its total value.
    ``awards`` counts the group's awards, and ``valued_awards`` those with a non-null value.
    """
    grouped = _awards_with_winners(raw).groupBy(*_WINNER_FIELDS)
    totals = grouped.agg(
        F.min("row_no").alias("row_no"),
        F.sum("value").alias("value"),
        F.count("*").alias("awards"),
        F.count("value").alias("valued_awards"),
    )
    return _explode_winners(totals, "awards", "valued_awards").filter(
        F.col("member_country").isNotNull()
    )


def _awards_with_winners(raw: DataFrame) -> DataFrame:
    value = capped_value(F.col("award_value_euro_fin_1"), VALUE_CAP_EUR)
    with_winner = filter_cancelled(raw).filter(F.col("win_name").isNotNull())
    return with_winner.select("row_no", *_WINNER_FIELDS, value.alias("value"))


def _explode_winners(awards: DataFrame, *passthrough_cols: str) -> DataFrame:
    def build_member(name: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("member_no"),
            name.alias("name"),
            name_key(name).alias("name_key"),
        )

    def get_member_value(array_col: str) -> Column:
        value = strip(F.try_element_at(array_col, F.col("member_no")))
        return F.when(~value.isin("", MISSING_VALUE_TOKEN), value)

    members = F.filter(
        F.transform(split_values(F.col("win_name")), build_member),
        lambda m: m["name_key"] != "",
    )
    with_arrays = awards.withColumns(
        {
            "winners": members,
            "countries": split_values(F.col("win_country_code")),
            "national_ids": split_values(F.col("win_nationalid")),
        }
    )
    # A plain inline would make Spark test the array for emptiness first, normalising names twice.
    winners = with_arrays.select("*", F.inline_outer("winners")).filter(
        F.col("member_no").isNotNull()
    )
    return winners.select(
        "row_no",
        "member_no",
        strip(F.col("name")).alias("member_name"),
        "name_key",
        get_member_value("countries").alias("member_country"),
        get_member_value("national_ids").alias("national_id"),
        F.try_divide("value", F.size("winners")).alias("share_eur"),
        *passthrough_cols,
    )
