"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Texts are scanned once, after which only ids and fingerprints are shuffled. Fingerprints are
deduplicated before the search, so exact duplicates contribute a single search key.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tenderlens.functions.text import quoted
from tenderlens.llm.batches import text_udf
from tenderlens.llm.frames import look_up, unused_column_name
from tenderlens.llm.hamming_trie import BITS, find_spanning_edges
from tenderlens.operators.graphs import connected_components
from tenderlens.operators.joins import broadcast_if_small
from tenderlens.scratch import checkpoint_as_parquet

_SHINGLES_PER_VOTE = 2**15


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprint parameters and the maximum Hamming distance between near duplicates.

    ``keys_per_node`` limits the number of keys searched per task and does not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    keys_per_node: int = 2**16

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            np.frombuffer(b"".join(map(self._fingerprint, encoded_texts)), "<i8")
        )

    def _fingerprint(self, text: bytes) -> bytes:
        words = text.lower().split()
        shifted_words = (
            islice(words, i, None) for i in range(min(self.shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(self.seed)), "<u8")
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_VOTE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_VOTE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` (as a long) and ``component_id`` of each row.

    The full ``text`` is lowercased (ASCII only) and split into words. A fingerprint bit is set if
    it is set in more than half of the shingles' XXH64 hashes; a text shorter than the shingle size
    is treated as one shingle. Documents are connected if the Hamming distance between their
    fingerprints is at most ``max_distance``. Each connected component is identified by its
    smallest ``doc_id``.

    Null and blank texts have fingerprint zero and are matched like any other text. Duplicate rows
    are preserved. Rows with a null id are grouped normally, and ``component_id`` is null only if
    every id in the component is null. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    return _assign_components(docs, config).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one canonical row per group from :func:`near_duplicate_groups`, with all its columns.

    The canonical row has the smallest ``doc_id``, nulls last. Ties are broken by content hash, so
    the result is deterministic. Null and blank texts belong to the same group. Empty input returns
    an empty DataFrame.
    """
    is_canonical = F.col("is_keeper")
    is_repeated = F.col("count") > 1
    duplicate_keys = broadcast_if_small(
        _assign_components(docs, config)
        .filter("has_copies")
        .groupBy("doc_id", "text_hash", "is_keeper")
        .count()
        .filter(~is_canonical | is_repeated)
    )
    temp_col = unused_column_name(docs)
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    row_content = F.struct(*map(quoted, docs.columns)).cast("string")
    row_number = F.row_number().over(
        Window.partitionBy(*join_keys.values()).orderBy(F.xxhash64(row_content))
    )
    deduplicated_canonical_rows = (
        look_up(docs, duplicate_keys.filter(is_canonical), join_keys, temp_col, "semi")
        .withColumn(temp_col, row_number)
        .filter(F.col(temp_col) == 1)
        .drop(temp_col)
    )
    return look_up(docs, duplicate_keys, join_keys, temp_col, "anti").union(
        deduplicated_canonical_rows
    )


def _assign_components(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Assign each row a fingerprint and a connected component, and flag the canonical rows."""
    fingerprint = text_udf(config.fingerprints, "long", "text").alias("fingerprint")
    doc_fingerprints = checkpoint_as_parquet(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint)
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "text_hash"
    )
    distinct_fingerprints = checkpoint_as_parquet(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("best"), F.count("*").alias("copies")
        )
    )
    edges = find_spanning_edges(
        distinct_fingerprints, config.max_distance, config.keys_per_node
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")

    # Most documents have no exact or near duplicate. Exclude them to keep the lookup table small.
    matched_fingerprints = checkpoint_as_parquet(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .select(
            "fingerprint",
            "best",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    canonical_lookup = broadcast_if_small(
        matched_fingerprints.groupBy("component").agg(F.min("best").alias("keeper"))
    )
    canonical_lookup = broadcast_if_small(
        matched_fingerprints.join(canonical_lookup, "component").select(
            "fingerprint", "keeper"
        )
    )
    canonical_key = F.coalesce("keeper", sort_key)
    return doc_fingerprints.join(canonical_lookup, "fingerprint", "left").select(
        *doc_fingerprints.columns,
        canonical_key["doc_id"].alias("component_id"),
        F.col("keeper").isNotNull().alias("has_copies"),
        (canonical_key == sort_key).alias("is_keeper"),
    )
