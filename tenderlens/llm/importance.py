"""Quality classification using importance resampling (Xie et al., 2023).

Two generative models over hashed unigrams and bigrams are fitted, one on a target corpus and one
on the raw corpus. A document's importance weight is its likelihood ratio under the two. Adding
Gumbel noise to the log weights and keeping the top k gives a weighted sample without replacement.

Each bigram also contributes a word-shape feature. There are few distinct shapes, so even a small
target corpus captures the capitalisation and punctuation of high-quality text, which generalises
to unseen words and languages.

Texts are never shuffled: tasks emit only one count per bucket and one key per document.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.batches import (
    Words,
    to_byte_buffer,
    splitmix64,
    map_text_partitions,
    text_udf,
)
from tenderlens.llm.frames import sample_labels, deterministic_uniform
from tenderlens.operators.ordering import with_running_totals
from tenderlens.scratch import checkpoint, checkpoint_as_parquet

# Fraction of positive documents held out of the target corpus to measure scores on unseen data.
_HOLDOUT_FRACTION = 0.25

# Shape class of each byte: "A" for uppercase, "0" for digits, itself for punctuation, else "a".
_BYTE_SHAPES = np.full(256, ord("a"))
_BYTE_SHAPES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_SHAPES[list(string.digits.encode())] = ord("0")
_BYTE_SHAPES[list(string.punctuation.encode())] = list(string.punctuation.encode())


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratios of target to raw probability for each n-gram hash bucket.

    The log weight of a text is the sum over its n n-grams, times ``horizon / (horizon + n)``. This
    normalisation ranks long texts by quality rather than length.
    """

    log_ratios: np.ndarray
    horizon: int

    @classmethod
    def fit(
        cls,
        raw_df: DataFrame,
        target_df: DataFrame,
        buckets: int = 2**14,
        horizon: int = 256,
    ) -> "ImportanceModel":
        """Fit the model on n-gram counts from the full ``text`` of every row in both DataFrames.

        The target model is smoothed towards the raw one, so an empty target gives equal weights.
        """
        raw_model = _count(raw_df, buckets) + 1.0
        raw_model /= raw_model.sum()
        target_model = _count(target_df, buckets) + buckets * raw_model
        target_model /= target_model.sum()
        return cls(np.log(target_model / raw_model), horizon)

    def log_weight(self, text: Column | str) -> Column:
        """Return the log importance weight of the full text, or zero if it is null or blank."""
        return text_udf(self._weigh, "double", text)

    def _weigh(self, texts: pa.Array) -> pa.Array:
        ngrams, text_indices = _hashed_ngrams(texts, len(self.log_ratios))
        length_norm = self.horizon / (
            self.horizon + np.bincount(text_indices, minlength=len(texts))
        )
        return pa.array(
            np.bincount(text_indices, self.log_ratios[ngrams], len(texts)) * length_norm
        )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    share: float,
    threshold: float = math.inf,
    seed: int = 0,
) -> DataFrame:
    """Flag a sample of k documents drawn by importance weight.

    k is the larger of a ``share`` of the documents and the number with a log weight above
    ``threshold``.

    Adds ``log_weight``, ``gumbel_key`` and ``kept``, replacing columns of the same names. The noise
    depends only on the seed and the nullable ``doc_id`` and ``text`` columns, so results are
    deterministic and duplicate rows are kept or dropped together, even if that keeps more than k.
    Empty input gives an empty result.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"The share to keep must be between 0 and 1, not {share}.")
    noise = -F.log(-F.log(deterministic_uniform(seed, "gumbel", "doc_id", "text")))
    scored = docs.withColumn("log_weight", model.log_weight("text"))
    scored = scored.withColumn("gumbel_key", F.col("log_weight") + noise)

    keys = checkpoint(scored.select("log_weight", "gumbel_key"))
    n_docs, n_above = keys.agg(
        F.count("*"), F.count_if(F.col("log_weight") > threshold)
    ).first()
    k = max(math.ceil(share * n_docs - 1e-6), n_above)
    # Recomputing the weights is cheaper than joining the texts to their checkpointed keys.
    return scored.withColumn("kept", F.col("gumbel_key") >= _kth_largest_key(keys, k))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 200_000,
    false_negative_cost: float = 5.0,
    seed: int = 0,
) -> DataFrame:
    """Run :func:`resample`, targeting the documents whose ``quality`` in ``labels`` is 1.

    The raw model is fitted on all documents, and the target is drawn from at most ``max_labels``
    labelled ones. These should be a random sample: a heavily duplicated text with no labelled copy
    gets a low weight.

    The labels also determine k. The fraction kept is at least their positive rate, and is raised to
    cover every document above the minimum-cost weight threshold, where dropping a good document
    costs ``false_negative_cost`` times as much as keeping a bad one. With no positive labels there
    is no target to compare against, so all documents are kept.
    """
    sample = sample_labels(labels, "quality", max_labels, seed)
    labelled = checkpoint_as_parquet(
        docs.select("doc_id", "text").join(sample, "doc_id")
    )
    in_target = F.col("label") & (
        deterministic_uniform(seed, "hold out", "doc_id") > _HOLDOUT_FRACTION
    )
    model = ImportanceModel.fit(docs, labelled.filter(in_target))

    weight = model.log_weight(F.when(~in_target, F.col("text"))).alias("weight")
    doc_scores = (
        labelled.select("doc_id", "label", in_target.alias("in_target"), weight)
        .groupBy("doc_id", "label", "in_target")
        .agg(F.min("weight").alias("weight"))
        .toArrow()
    )
    is_positive, is_train, weights = (
        doc_scores[c].to_numpy() for c in ("label", "in_target", "weight")
    )
    if not is_train.any():
        return resample(docs, model, 1.0, seed=seed)
    threshold = _find_best_threshold(
        weights[~is_train], is_positive[~is_train], false_negative_cost
    )
    return resample(docs, model, float(is_positive.mean()), threshold, seed)


def _hashed_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every unigram, bigram and bigram shape."""
    words = Words.of(texts)
    unigrams = words.hashes()
    shapes = _word_shapes(words)
    in_same_text = words.owners[1:] == words.owners[:-1]
    is_repeated = words.ids[1:] == words.ids[:-1]
    bigrams = (splitmix64(unigrams[:-1]) + unigrams[1:])[in_same_text]
    bigram_shapes = splitmix64(
        (shapes[:-1] << 17 | shapes[1:] << 1 | is_repeated)[in_same_text]
    )
    ngrams = (
        np.concatenate([unigrams, bigrams, bigram_shapes]) % np.uint64(buckets)
    ).astype(np.int64)
    bigram_text_indices = words.owners[1:][in_same_text]
    return ngrams, np.concatenate(
        [words.owners, bigram_text_indices, bigram_text_indices]
    )


def _word_shapes(words: Words) -> np.ndarray:
    """Pack the shape classes of each word's first and last bytes into 16 bits."""
    data, offsets = to_byte_buffer(words.vocabulary)
    first = _BYTE_SHAPES[data[offsets[:-1]]]
    last = _BYTE_SHAPES[data[offsets[1:] - 1]]
    return (first << 8 | last)[words.ids]


def _count(docs: DataFrame, buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for texts in batches:
            counts += np.bincount(_hashed_ngrams(texts, buckets)[0], minlength=buckets)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = map_text_partitions(docs, count_partition, "bucket long, n long")
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), buckets)


def _find_best_threshold(
    weights: np.ndarray, is_positive: np.ndarray, false_negative_cost: float
) -> float:
    """Return the minimum-cost threshold, where documents at or below that weight are dropped.

    It lies between two adjacent weights, moving lower as ``false_negative_cost`` increases.
    """
    unique_weights, inverse = np.unique(weights, return_inverse=True)
    cost_if_dropped = np.where(
        is_positive, false_negative_cost / _HOLDOUT_FRACTION, -1.0
    )
    n_dropped = np.cumsum([0, *np.bincount(inverse, cost_if_dropped)]).argmin()
    if n_dropped == 0:
        return -math.inf
    bounds = unique_weights[n_dropped - 1 : n_dropped + 1]
    return float(bounds[0] + (bounds[-1] - bounds[0]) / (1 + false_negative_cost))


def _kth_largest_key(keys: DataFrame, k: int) -> float:
    """Find the k-th largest Gumbel key with a distributed sort, since k grows with the corpus."""
    if k == 0:
        return math.inf
    key_counts = keys.groupBy("gumbel_key").count()
    ranked = with_running_totals(
        key_counts, [F.desc("gumbel_key")], {"rank": F.col("count")}
    )
    return ranked.filter(F.col("rank") >= k).agg(F.max("gumbel_key")).first()[0]
