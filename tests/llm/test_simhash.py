"""Test SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

from collections.abc import Iterable
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tenderlens.llm import queries
from tenderlens.llm.hamming_trie import find_spanning_edges
from tenderlens.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, lower_ascii, prose, split_words


def fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_components(
    keys: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {key: frozenset([key]) for key in keys}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_near_pairs(keys: Iterable[int], distance: int) -> list[tuple[int, int]]:
    return [(a, b) for a, b in combinations(keys, 2) if (a ^ b).bit_count() <= distance]


def collect_links(
    spark, keys: set[int], distance: int, keys_per_node: int
) -> list[tuple[int, int]]:
    signed_keys = make_df(
        spark, "fingerprint long", ((key - (key >> 63 << 64),) for key in keys)
    )
    edges = find_spanning_edges(signed_keys, distance, keys_per_node).collect()
    return [(a % 2**64, b % 2**64) for a, b in edges]


@pytest.mark.parametrize(
    "distance, keys_per_node", [(3, 10_000), (3, 30), (1, 200), (4, 200)]
)
def test_trie_connected_components_match_brute_force(spark, distance, keys_per_node):
    rng = Random(distance)
    keys = {0, 1, 2**63, 2**64 - 1}
    for _ in range(150):
        key = rng.getrandbits(64)
        for _ in range(8):
            key ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            keys.add(key)
    edges = collect_links(spark, keys, distance, keys_per_node)
    assert find_components(keys, edges) == find_components(
        keys, brute_force_near_pairs(keys, distance)
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    keys = {sum(1 << bit for bit in bits) for bits in combinations(range(4, 60), 2)} | {
        0
    }
    edges = collect_links(spark, keys, 3, 10_000)
    assert find_components(keys, edges)[0] == keys
    assert 5 * len(edges) < len(brute_force_near_pairs(keys, 3))


def test_document_groups_match_brute_force(spark, at_scale, tmp_path):
    rng = Random(2)
    originals = [prose(rng, 1500) for _ in range(12)]
    edited = [f"{text.upper()} {prose(rng, n)}" for n, text in enumerate(originals)]
    texts = [
        *edited,
        *EDGE_CASE_TEXTS,
        *originals,
        *[originals[0]] * 20,
        "a b c " * 30_000,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    fingerprints = [*map({text: fingerprint(text) for text in set(texts)}.get, texts)]
    groups = find_components(fingerprints, brute_force_near_pairs(set(fingerprints), 3))
    assert any(len(group) > 1 for group in groups.values())
    expected = [
        (i, f"{fp:016x}", min(map(fingerprints.index, groups[fp])))
        for i, fp in enumerate(fingerprints)
    ]
    assert_same_rows(queries.simhash_groups(spark, str(tmp_path)), expected)


def test_short_text_fingerprint_matches_spark_xxhash64(spark):
    docs = make_df(spark, "doc_id long, text string", [(None, " Two\twörds")])
    groups = near_duplicate_groups(docs)
    matches_spark_hash = F.col("fingerprint") == F.xxhash64(F.lit("two wörds"))
    assert groups.select(matches_spark_hash, "component_id").collect() == [(True, None)]


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (prose(Random(seed), 40) for seed in range(4))
    expected = [(1, a), (2, b), (3, c), (None, d), (5, None)]
    duplicates = [
        (1, a),
        (1, a),
        (3, a.upper()),
        (None, b),
        (None, d),
        (6, ""),
        (6, ""),
    ]
    docs = make_df(spark, "doc_id long, text string", duplicates + expected)
    deduplicated = drop_near_duplicates(
        corpus.with_clashing_columns(docs, ["fingerprint", "text_hash"])
    )
    corpus.assert_input_columns_preserved(deduplicated)
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
