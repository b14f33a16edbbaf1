"""Resample sources to target mixture weights using only DataFrame functions.

A mix plan has one row per source: the number of full epochs, and a cutoff on a seeded random value
that selects documents for the final partial epoch. Planning does not shuffle the document text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.frames import (
    WORD_PATTERN,
    look_up,
    deterministic_uniform,
    unused_column_name,
)
from tenderlens.operators.joins import broadcast_if_small, null_safe_join
from tenderlens.operators.ordering import with_row_number, with_running_totals
from tenderlens.scratch import checkpoint


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling ``budget`` times the corpus word count, up to ``max_epochs`` per source."""

    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    order = [F.col("source").asc_nulls_last()]
    sources = with_row_number(docs.select("source").distinct(), order, "place", start=0)
    weight = F.lit([float(weight) for weight in cycle])[F.col("place") % len(cycle)]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add sampling counts to each document, replacing existing columns of the same names.

    ``weights`` has ``source`` and ``weight`` columns. The budget is allocated by weight. Each
    source is capped at ``max_epochs`` times its size, and the excess is redistributed to the rest.

    - ``size``: the word count of ``text``, or 0 if it is null.
    - ``source_size`` and ``target``: the source's total and target word counts.
    - ``copies`` and ``taken``: the number of copies sampled and their total word count.

    A source's sampled word count is within half a document of its target. Null is treated as a
    regular source. Sources with no words or no positive weight are not sampled. Rows with the same
    ``doc_id``, ``text`` and ``source`` are sampled together as one document. Empty input returns
    an empty result.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sample_key = deterministic_uniform(config.seed, "mix", "doc_id", "text")
    sizes = docs.groupBy("source", sample_key.alias("draw")).agg(
        F.sum(word_count).alias("size")
    )
    # Range partitioning avoids skew even when one source holds most of the corpus.
    running_totals = with_running_totals(
        sizes, ["source", "draw"], {"through": F.col("size")}
    )
    plans = broadcast_if_small(
        _compute_epoch_cutoffs(
            running_totals, _compute_source_targets(running_totals, weights, config)
        )
    )

    plan_column = unused_column_name(docs)
    plan = F.col(plan_column)
    copies = plan["whole_epochs"] + F.when(
        sample_key <= plan["last_draw"], 1
    ).otherwise(0)
    size_columns = {
        "size": word_count,
        "source_size": plan["source_size"],
        "target": plan["target"],
    }
    return (
        look_up(docs, plans, {"source": F.col("source")}, plan_column)
        .withColumns({**size_columns, "copies": copies})
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop(plan_column)
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row of :func:`plan_mix` ``copies`` times, adding a zero-based ``epoch``."""
    epochs = F.sequence(F.lit(0), F.col("copies") - 1)
    return (
        plan_mix(docs, weights, config)
        .filter("copies > 0")
        .withColumn("epoch", F.explode(epochs))
    )


def _compute_source_targets(
    running_totals: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size, target and starting offset (``before``) in the running total."""
    sizes = running_totals.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.min(F.col("through") - F.col("size")).alias("before"),
    )
    valid_weights = weights.filter((F.col("weight") > 0) & ~F.isnan("weight"))
    source_weights = valid_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = checkpoint(
        null_safe_join(sizes, source_weights, ["source"], "left").fillna(0.0, "weight")
    )
    cap = F.col("source_size") * float(config.max_epochs)
    words_per_weight = _solve_words_per_weight(sources, cap, config.budget)
    return sources.withColumn(
        "target", F.least(cap, F.col("weight") * words_per_weight)
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for the words per unit of weight that meet the budget, subject to per-source caps.

    Uses water-filling: each iteration clamps the sources that reach their cap and redistributes
    the remaining budget. The estimate never decreases, and converges once no new source is capped.
    """
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        remaining_words = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        next_estimate = sources.agg(
            F.try_divide(remaining_words, uncapped_weight)
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _compute_epoch_cutoffs(running_totals: DataFrame, sources: DataFrame) -> DataFrame:
    """Split each target into full epochs and the sampling cutoff that best fits the remainder."""
    whole_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = broadcast_if_small(sources.withColumn("whole_epochs", whole_epochs))
    remaining_words = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    midpoint = F.col("through") - F.col("before") - F.col("size") / 2
    return (
        null_safe_join(running_totals, sources, ["source"])
        .groupBy("source", "source_size", "target", "whole_epochs")
        .agg(
            F.max(F.when(midpoint < remaining_words, F.col("draw"))).alias("last_draw")
        )
    )
