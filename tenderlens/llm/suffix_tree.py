"""Language-model scoring with a probabilistic suffix tree over words (Ron et al., 1996).

The root is a unigram model of the training words. Below the root, a node is a context of one or
more preceding words, with the count of every token that follows it. It is retained if it reaches a
minimum count and its distribution diverges from that of its parent, the context without its first
word. A token is scored using the longest suffix of its history that is in the tree.

The root and the few hot contexts form the *trunk*, which is sent to every task. Its (node, next
token) *pairs* are counted by their 64-bit hashes, so no node is a hot key. Every other context
belongs to a *branch*: a child of the trunk with all its descendants. A branch fits in one task, so
a token is shuffled to it once for all depths, and a training token can be scored there as soon as
the branch is built. Pairs and branches scale with the corpus, so they stay in distributed tables.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tenderlens.llm import batches
from tenderlens.llm.batches import splitmix64
from tenderlens.llm.frames import look_up, unused_column_name
from tenderlens.llm.packets import (
    Wave,
    assign_buckets,
    compress,
    choose_bucket_count,
    choose_replication_factor,
    to_packet_column,
    decompress,
    pack,
    packet_schema,
    packing_order,
    prime_allocator,
    store,
    stored_meanwhile,
    unpack,
)
from tenderlens.operators.joins import union_by_name
from tenderlens.scratch import new_scratch_dir

# The hash of the boundary token, which marks both the start and the end of a text.
_BOUNDARY = 0

# The hash of the empty context, and also its index in the trunk.
_ROOT = 0

# The id for out-of-vocabulary words, also used to pad missing history.
_NO_WORD = 0

# Makes the hash of an n-gram depend on the order of its words.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D

# Each wave rescans the slices. They have far fewer distinct pairs than tokens to shuffle.
_PAIR_WAVES, _TOKEN_WAVES = 2, 3

_TOKENS_PER_TASK = 2**23

# The Parquet codec for arrays that are already compressed.
_NO_COMPRESSION = "uncompressed"

# Schemas of the sums over a text's tokens, and over a context's next tokens.
_SUMS_SCHEMA = "row long, n_tokens long, known double, over_unknown double, gain double"
_EVIDENCE_SCHEMA = (
    "node long, count double, distinct double, n_suffix double, divergence double"
)

# The arrays for one level of a bucket's branches. A context is keyed by its parent's index and
# its first word, and a successor by its context's index and the token.
_LEVEL_COLUMNS = ("contexts", "count", "successors", "n", "n_suffix")

_Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class TreeSettings:
    """Pruning and smoothing settings for the suffix tree.

    A context has at most ``max_depth`` words, and must occur at least ``min_count`` times,
    regardless of corpus size. Each observed next token is estimated from its count minus
    ``discount``, and the remaining probability mass backs off to the context's suffix. A context is
    retained if it diverges from its suffix by at least ``min_divergence`` nats and by more than
    chance, or if a descendant is retained. The root adds ``pseudo_count`` to each token, and to one
    unknown token.

    Contexts that would skew a bucket, and precede at least ``hot_frequency`` of all tokens, are
    sent to every task instead of being joined. This does not affect the scores.
    """

    max_depth: int = 3
    min_count: int = 4
    hot_frequency: float = 5e-6
    min_divergence: float = 0.002
    discount: float = 0.75
    pseudo_count: float = 0.1


@dataclass(frozen=True)
class _Trunk:
    """Hashes, depths and parent indices of the root and the hot contexts, ordered parents first."""

    hashes: pd.Index
    depths: np.ndarray
    parents: np.ndarray

    @classmethod
    def find(
        cls, corpus: DataFrame, least: float, total: int, max_depth: int
    ) -> "_Trunk":
        """Find hot contexts, which occur ``least`` times or more.

        The search is approximate, but includes every context that occurs twice that often.
        """

        def count_slice(tokens: _Arrays) -> Iterator[pa.RecordBatch]:
            ids = tokens["ids"]
            vocabulary = tokens["vocabulary"]
            context_lengths = _context_lengths(tokens["lengths"], max_depth)
            slice_threshold = least * tokens["n_tokens"] / total
            positions = (
                np.flatnonzero((np.bincount(ids) >= slice_threshold).take(ids[:-1])) + 1
            )
            nodes = np.zeros_like(positions)
            hashes = np.array([_ROOT])
            for depth in range(1, max_depth + 1):
                keep = np.flatnonzero(context_lengths[positions] >= depth)
                positions = positions[keep]
                keys, nodes, n = _tally(
                    nodes[keep] * len(vocabulary) + ids[positions - depth]
                )
                parents, is_hot = hashes[keys // len(vocabulary)], n >= slice_threshold
                hashes = _extend_context_hashes(
                    parents, vocabulary[keys % len(vocabulary)]
                )
                stats = {
                    "depth": np.full_like(n, depth),
                    "hash": hashes,
                    "parent": parents,
                    "n": n,
                }
                yield pa.record_batch(
                    {name: column[is_hot] for name, column in stats.items()}
                )
                keep = np.flatnonzero(is_hot[nodes])
                positions, nodes = positions[keep], nodes[keep]

        counts_df = _map_slices(
            corpus, count_slice, "depth long, hash long, parent long, n long"
        )
        hot_df = (
            _totals(counts_df, "depth", "hash", "parent")
            .where(F.col("n") >= least)
            .drop("n")
        )
        table = hot_df.toArrow().sort_by(
            [("depth", "ascending"), ("hash", "ascending")]
        )
        depths, hashes, parents = (
            np.append(_ROOT, column.to_numpy()) for column in table.columns
        )
        return cls(
            pd.Index(hashes),
            depths.astype(np.int16),
            pd.Index(hashes).get_indexer(parents),
        )

    def pairs(self, tokens: _Arrays) -> _Arrays:
        """Return a slice's distinct (``node``, ``word``) pairs, starting with its vocabulary.

        ``here`` is each pair's count in the slice, and ``suffix`` is the index of the pair with the
        parent node and the same word. ``longest`` maps each token to its longest-context pair.
        """
        ids = tokens["ids"]
        vocabulary = tokens["vocabulary"]
        hashes = self.hashes.to_numpy()
        words = np.arange(len(vocabulary))
        local_counts = np.bincount(ids)
        local_counts[0] -= len(
            tokens["lengths"]
        )  # The start of a text is not predicted.
        parts = [(np.zeros_like(words), words, words, local_counts)]
        longest = ids.copy()
        context_lengths = _context_lengths(tokens["lengths"], self.depths[-1])
        word_nodes = self.hashes.get_indexer(_extend_context_hashes(_ROOT, vocabulary))
        positions = np.flatnonzero(
            np.roll((word_nodes >= 0)[ids], 1) & (context_lengths > 0)
        )
        nodes = word_nodes[ids[positions - 1]]
        is_parent = np.isin(np.arange(len(hashes)), self.parents[1:])
        for depth in range(1, self.depths[-1] + 1):
            keys, inverse, local_counts = _tally(nodes * len(words) + ids[positions])
            suffixes = np.empty_like(keys)
            suffixes[inverse] = longest[positions]
            longest[positions] = inverse + sum(len(part[0]) for part in parts)
            parts.append((*np.divmod(keys, len(words)), suffixes, local_counts))
            keep = np.flatnonzero(is_parent[nodes])
            positions, nodes = positions[keep], nodes[keep]
            previous_words = vocabulary[ids[positions - depth - 1]]
            nodes = self.hashes.get_indexer(
                _extend_context_hashes(hashes[nodes], previous_words)
            )
            keep = (nodes >= 0) & (context_lengths[positions] > depth)
            positions, nodes = positions[keep], nodes[keep]
        pairs = dict(
            zip(("node", "word", "suffix", "here"), map(np.concatenate, zip(*parts)))
        )
        pair_hashes = _extend_context_hashes(
            hashes[pairs["node"]], vocabulary[pairs["word"]]
        )
        return {**pairs, "hash": pair_hashes, "longest": longest}


@dataclass(frozen=True)
class _Estimator:
    """Computes context statistics from the next-token counts of each context and its parent."""

    settings: TreeSettings
    train_tokens: int
    root_total: float

    def smoothing(self, is_root_child: np.ndarray) -> np.ndarray:
        return np.where(
            is_root_child, self.settings.pseudo_count, -self.settings.discount
        )

    def log_ratios(
        self, n: np.ndarray, n_suffix: np.ndarray, is_root_child: np.ndarray
    ) -> np.ndarray:
        """Return the log ratio of each token's smoothed counts in its context and in the parent."""
        return np.log(
            (n - self.settings.discount) / (n_suffix + self.smoothing(is_root_child))
        )

    def evidence(
        self, n: np.ndarray, n_suffix: np.ndarray, log_ratios: np.ndarray
    ) -> _Arrays:
        """Return each next token's contribution to the sums for its context."""
        terms = {"count": n, "distinct": np.ones(len(n)), "n_suffix": n_suffix}
        return {**terms, "divergence": (n - self.settings.discount) * log_ratios}

    def judge(
        self, sums: _Arrays, parent_count: np.ndarray, is_root_child: np.ndarray
    ) -> _Arrays:
        """Test whether each context ``diverges`` from its parent, and compute its log ``backoff``.

        ``offset`` converts a token's log count ratio to a log probability ratio, minus the backoff.
        """
        count = sums["count"]
        distinct = np.rint(sums["distinct"])
        unseen_mass = distinct * self.settings.discount / count
        scale = np.log(parent_count / count)
        seen_in_parent = np.rint(sums["n_suffix"]) + distinct * self.smoothing(
            is_root_child
        )
        backoff = np.log(unseen_mass / (1 - seen_in_parent / parent_count))
        divergence = (
            sums["divergence"] / count
            + (1 - unseen_mass) * scale
            + unseen_mass * backoff
        )
        # The Bayesian information criterion penalises each parameter by half the log token count.
        bic_penalty = distinct * np.log(self.root_total) / 2 / count
        diverges = (divergence >= self.settings.min_divergence) & (
            divergence >= bic_penalty
        )
        return {"diverges": diverges, "backoff": backoff, "offset": scale - backoff}


@dataclass(frozen=True)
class _Pairs:
    """Trunk pair counts, one row per bucket. A word's id encodes its bucket and its rank in it."""

    table: DataFrame
    trunk: _Trunk
    n_buckets: int
    n_words: int
    id_bits: int

    @classmethod
    def count(
        cls,
        corpus: DataFrame,
        trunk: _Trunk,
        n_buckets: int,
        path: str,
        stack: ExitStack,
    ) -> tuple["_Pairs", DataFrame]:
        """Count the pairs in a corpus, and also return the responses :meth:`ask` would give for it.

        The responses are only available until ``stack`` closes.
        """

        def count_slice(tokens: _Arrays) -> Iterator[pa.RecordBatch]:
            pairs = trunk.pairs(tokens)
            hashes = pairs["hash"]
            n = np.int32(pairs["here"])
            is_word = pairs["node"] == _ROOT
            packets = pack(
                assign_buckets(hashes, n_buckets), hash=hashes, n=n, is_word=is_word
            )
            yield _with_slice_id(packets, tokens)

        def count_bucket(packets: pa.Table) -> pa.Table:
            hashes, inverse = np.unique(unpack(packets, "hash"), return_inverse=True)
            n = np.bincount(inverse, unpack(packets, "n", np.int32)).astype(np.int64)
            n_words = np.count_nonzero(
                np.bincount(inverse, unpack(packets, "is_word", bool))
            )
            sizes = {"n_pairs": len(n), "n_words": n_words}
            row = pa.table(
                _serialise_row(
                    bucket=packets["bucket"][0].as_py(), hash=hashes, n=n, **sizes
                )
            )
            return pa.concat_tables(
                [row, _build_rank_responses(packets, inverse + 1, n)],
                promote_options="default",
            )

        packets = _map_slices(
            corpus, count_slice, _packet_schema_with_slice_id("hash", "n", "is_word")
        )
        schema = f"{_packet_schema_with_slice_id('hash', 'rank', 'n')}, n_pairs long, n_words long"
        counts_df = packets.groupBy("bucket").applyInArrow(count_bucket, schema)
        counts_df = stack.enter_context(stored_meanwhile(counts_df))
        table = store(
            counts_df.where("slice IS NULL").drop("rank", "slice"),
            path,
            _NO_COMPRESSION,
        )
        n_words, max_pairs = (
            x or 0 for x in table.agg(F.sum("n_words"), F.max("n_pairs")).first()
        )
        pairs = cls(
            table, trunk, n_buckets, n_words, ((max_pairs + 1) * n_buckets).bit_length()
        )
        return pairs, counts_df.where("slice IS NOT NULL").select(
            "bucket", "rank", "n", "slice"
        )

    def ask(self, corpus: DataFrame, n_tokens: int) -> DataFrame:
        """Look up each slice's pairs as packets of ``rank`` and count ``n``, both 0 if unknown."""
        trunk, n_buckets = self.trunk, self.n_buckets

        def build_requests(tokens: _Arrays) -> Iterator[pa.RecordBatch]:
            hashes = trunk.pairs(tokens)["hash"]
            yield _with_slice_id(
                pack(assign_buckets(hashes, n_buckets), hash=hashes), tokens
            )

        def look_up_pairs(requests: pa.Table, model_rows: pa.Table) -> pa.Table:
            known_pairs = next(
                _deserialise_rows(model_rows),
                dict.fromkeys(("hash", "n"), np.empty(0, np.int64)),
            )
            ranks = (
                pd.Index(known_pairs["hash"]).get_indexer(unpack(requests, "hash")) + 1
            )
            return _build_rank_responses(requests, ranks, known_pairs["n"])

        requests = _map_slices(
            corpus, build_requests, _packet_schema_with_slice_id("hash")
        )
        buckets = _meet(requests, self.table, n_tokens // n_buckets)
        return buckets.applyInArrow(
            look_up_pairs, _packet_schema_with_slice_id("rank", "n")
        )

    def attach(
        self,
        corpus: DataFrame,
        n_tokens: int,
        summarise: Callable[[_Arrays, _Arrays], _Arrays],
        summary_schema: str,
        stack: ExitStack,
        cached_responses: DataFrame | None = None,
    ) -> DataFrame:
        """Join each slice's pairs to their word ids and counts ``n``, and add a ``summary``.

        The lookup is skipped if ``cached_responses`` from :meth:`count` are given. The result is
        materialised until ``stack`` closes.
        """
        trunk, n_buckets = self.trunk, self.n_buckets

        def enrich_slice(slice_rows: pa.Table, responses: pa.Table) -> pa.Table:
            tokens = next(_deserialise_rows(slice_rows))
            responses = responses.sort_by("bucket")
            pairs = trunk.pairs(tokens)
            buckets = assign_buckets(pairs["hash"], n_buckets)
            order, ranks, n = packing_order(buckets), *np.empty(
                (2, len(buckets)), np.int64
            )
            ranks[order], n[order] = unpack(responses, "rank", np.int32), unpack(
                responses, "n"
            )
            summary = batches.make_struct_array(**summarise(tokens, {**pairs, "n": n}))
            ids = np.where(ranks > 0, ranks * n_buckets + buckets, _NO_WORD)
            pairs.update(n=n, word=ids[pairs["word"]])
            row = _serialise_row(
                **{name: (tokens | pairs)[name] for name in ("slice", *array_columns)}
            )
            row["summary"] = pa.ListArray.from_arrays([0, len(summary)], summary)
            return pa.table(row)

        array_columns = ("rows", "lengths", "longest", "node", "word", "suffix", "n")
        binary_fields = ", ".join(f"{name} binary" for name in array_columns)
        schema = f"slice long, {binary_fields}, summary array<struct<{summary_schema}>>"
        parts = []
        waves = Wave.plan(n_tokens, _PAIR_WAVES)
        tokens_per_wave = n_tokens // len(waves)
        for wave in waves:
            in_wave = wave.has_column(
                F.xxhash64("slice")
            )  # Hash to distribute slices evenly.
            slices = _coalesce_small_partitions(corpus.where(in_wave), tokens_per_wave)
            responses = (
                self.ask(slices, tokens_per_wave)
                if cached_responses is None
                else cached_responses.where(in_wave)
            )
            grouped_slices = slices.toDF(*slices.columns).groupBy("slice")
            enriched_df = grouped_slices.cogroup(
                responses.groupBy("slice")
            ).applyInArrow(enrich_slice, schema)
            parts.append(
                stack.enter_context(stored_meanwhile(enriched_df, _NO_COMPRESSION))
            )
        return _coalesce_small_partitions(union_by_name(parts), n_tokens)


@dataclass(frozen=True)
class _BranchRouter:
    """Shuffles tokens from slices with attached pairs to their branches for counting or scoring."""

    estimator: _Estimator
    trunk_depths: np.ndarray
    trunk_counts: np.ndarray
    n_buckets: int
    id_bits: int

    @property
    def _id_type(self) -> type:
        return np.int32 if self.id_bits < 31 else np.int64

    @property
    def _node_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.trunk_depths))

    @property
    def _count_type(self) -> np.dtype:
        return np.min_scalar_type(self.estimator.train_tokens)

    def grow(self, corpus: DataFrame, wave: Wave, with_gains: bool) -> DataFrame:
        """Build and prune a wave's branches, returning one row per ``bucket`` and ``level``.

        ``with_gains`` also scores the tokens in the same pass, adding rows with a null level.
        """

        def fit_bucket(packets: pa.Table) -> pa.Table:
            rows, bucket = [], packets["bucket"][0].as_py()
            levels = list(self._prune(list(self._count(packets))))
            for depth, level in enumerate(levels):
                trunk_parents = (
                    [] if depth else np.unique(level["contexts"] >> self.id_bits)
                )
                row = _serialise_row(bucket=bucket, **level, level=depth)
                rows.append(
                    pa.table(
                        {
                            **row,
                            "stems": pa.array([trunk_parents], pa.list_(pa.int64())),
                        }
                    )
                )
            if with_gains:
                rows.append(self._answer(packets, levels, wave))
            return pa.concat_tables(rows, promote_options="default")

        def get_suffix_counts(tokens: _Arrays, places: np.ndarray) -> np.ndarray:
            return tokens["n"].astype(self._count_type)[tokens["longest"][places]]

        schema = f"{packet_schema(*_LEVEL_COLUMNS)}, level long, stems array<long>"
        if with_gains:
            packets = self._send(
                corpus, wave, n_suffix=get_suffix_counts, owner=_token_row_indices
            )
            schema += ", row binary, gain binary"
        else:
            packets = self._send(corpus.drop("rows"), wave, n_suffix=get_suffix_counts)
        return packets.groupBy("bucket").applyInArrow(fit_bucket, schema)

    def gains(
        self, corpus: DataFrame, n_tokens: int, table: DataFrame, wave: Wave
    ) -> DataFrame:
        """Return the log-probability gain from a wave's branches for each ``row`` that has one."""

        def score_bucket(requests: pa.Table, model_rows: pa.Table) -> pa.Table:
            return self._answer(
                requests, list(_deserialise_rows(model_rows.sort_by("level"))), wave
            )

        requests = self._send(corpus.drop("n"), wave, owner=_token_row_indices)
        wave_train_tokens = int(self.estimator.root_total) // wave.n_waves
        model_df = _coalesce_small_partitions(
            table.where(wave.has_column("bucket")).drop("stems"), wave_train_tokens
        )
        buckets = _meet(requests, model_df, n_tokens // self.n_buckets)
        return _sum_gains(
            buckets.applyInArrow(score_bucket, packet_schema("row", "gain"))
        )

    def _answer(
        self, requests: pa.Table, levels: list[_Arrays], wave: Wave
    ) -> pa.Table:
        """Score a bucket's tokens and return packets of the ``gain`` for each ``row`` with one."""
        sizes = pc.binary_length(requests["owner"]).to_numpy() // 4
        rows = np.repeat(requests["slice"].to_numpy(), sizes) + unpack(
            requests, "owner", np.int32
        )
        gains = self._walk(requests, levels)
        nonzero = np.flatnonzero(gains)
        rows, gains = rows[nonzero], gains[nonzero]
        run_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        rows = rows[run_starts]
        gains = np.add.reduceat(gains, run_starts)
        # Keep adjacent rows in the same bucket so that their ids compress well.
        buckets = assign_buckets(splitmix64(rows >> 6).view(np.int64), self.n_buckets)
        return pa.table(pack(buckets // wave.n_waves, row=rows, gain=gains))

    def _send(
        self,
        corpus: DataFrame,
        wave: Wave,
        **extra_columns: Callable[[_Arrays, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Pack each ``token`` with its trunk ``node``, the words before it, and extra columns."""
        max_depth = self.estimator.settings.max_depth
        in_wave = wave.has(np.arange(self.n_buckets))

        def pack_slice(tokens: _Arrays) -> Iterator[pa.RecordBatch]:
            words = tokens["word"].astype(self._id_type).take(tokens["longest"])
            nodes = tokens["node"].astype(self._node_type).take(tokens["longest"])
            branch_words = np.roll(words, 1)
            hot = np.flatnonzero(nodes != _ROOT)
            branch_words[hot] = words.take(
                hot - 1 - self.trunk_depths.take(nodes.take(hot))
            )
            buckets = assign_buckets(branch_words + nodes, self.n_buckets)
            positions = np.flatnonzero(
                in_wave.take(buckets) & (branch_words != _NO_WORD)
            )
            depths = self.trunk_depths.take(nodes.take(positions))
            remaining = (
                _context_lengths(tokens["lengths"], max_depth).take(positions) - depths
            )
            positions, depths, remaining = (
                column[remaining > 0] for column in (positions, depths, remaining)
            )
            columns = {"node": nodes[positions], "token": words[positions]}
            columns |= {
                name: extract(tokens, positions)
                for name, extract in extra_columns.items()
            }
            for level, name in enumerate(history_columns):
                previous_words = words.take(
                    positions - depths - (level + 1), mode="clip"
                )
                columns[name] = np.where(remaining > level, previous_words, _NO_WORD)
            yield _with_slice_id(pack(buckets[positions], **columns), tokens)

        history_columns = [f"word{level}" for level in range(max_depth)]
        schema = _packet_schema_with_slice_id(
            "node", "token", *extra_columns, *history_columns
        )
        return _map_slices(corpus.drop("summary", "suffix"), pack_slice, schema)

    def _keys(
        self,
        nodes: np.ndarray,
        packets: pa.Table,
        word_column: str,
        positions: np.ndarray,
    ) -> np.ndarray:
        return (
            nodes << self.id_bits
            | unpack(packets, word_column, self._id_type)[positions]
        )

    def words(self, keys: np.ndarray) -> np.ndarray:
        return keys & (2**self.id_bits - 1)

    def _count(self, packets: pa.Table) -> Iterator[_Arrays]:
        """Yield a bucket's frequent contexts and all their next-token counts, level by level."""
        settings = self.estimator.settings
        nodes = unpack(packets, "node", self._node_type).astype(np.int64)
        positions = np.arange(len(nodes))
        counts = unpack(packets, "n_suffix", self._count_type)
        for level in range(settings.max_depth):
            contexts, nodes, count = _tally(
                self._keys(nodes, packets, f"word{level}", positions)
            )
            frequent = (count >= settings.min_count) & (
                self.words(contexts) != _NO_WORD
            )
            keep = np.flatnonzero(frequent[nodes])
            positions = positions[keep]
            nodes = (np.cumsum(frequent) - 1)[nodes[keep]]
            successors, inverse, n = _tally(
                self._keys(nodes, packets, "token", positions)
            )
            n_suffix = np.empty_like(n)
            n_suffix[inverse] = counts[keep]
            counts = n[inverse]
            yield dict(
                zip(
                    _LEVEL_COLUMNS,
                    (contexts[frequent], count[frequent], successors, n, n_suffix),
                )
            )

    def _judge(self, levels: list[_Arrays]) -> Iterator[_Arrays]:
        """Yield each level's divergence test results and the ``gain`` of its successors."""
        parent_counts = self.trunk_counts
        for depth, level in enumerate(levels):
            parents, nodes = (
                level["contexts"] >> self.id_bits,
                level["successors"] >> self.id_bits,
            )
            is_root_child = (parents == _ROOT) & (depth == 0)
            ratios = self.estimator.log_ratios(
                level["n"], level["n_suffix"], is_root_child[nodes]
            )
            evidence = self.estimator.evidence(level["n"], level["n_suffix"], ratios)
            sums = {name: np.bincount(nodes, terms) for name, terms in evidence.items()}
            stats = self.estimator.judge(sums, parent_counts[parents], is_root_child)
            yield {**stats, "gain": ratios + stats["offset"][nodes]}
            parent_counts = level["count"]

    def _prune(self, levels: list[_Arrays]) -> Iterator[_Arrays]:
        """Prune each level to the contexts that diverge or have a retained child."""
        retained = [stats["diverges"] for stats in self._judge(levels)]
        for depth in range(len(levels) - 1, 0, -1):
            retained[depth - 1][
                levels[depth]["contexts"][retained[depth]] >> self.id_bits
            ] = True

        def reindex(keys: np.ndarray) -> np.ndarray:
            return new_indices[keys >> self.id_bits] << self.id_bits | self.words(keys)

        new_indices = np.arange(len(self.trunk_depths))
        for level, keep in zip(levels, retained):
            contexts, new_indices = (
                reindex(level["contexts"][keep]),
                np.cumsum(keep) - 1,
            )
            keep_successors = keep[level["successors"] >> self.id_bits]
            successors = reindex(level["successors"][keep_successors])
            counts = level["n"][keep_successors], level["n_suffix"][keep_successors]
            yield dict(
                zip(
                    _LEVEL_COLUMNS,
                    (contexts, level["count"][keep], successors, *counts),
                )
            )

    def _walk(self, requests: pa.Table, levels: list[_Arrays]) -> np.ndarray:
        """Traverse each token's branch and sum its gains over the matching contexts."""
        nodes = unpack(requests, "node", self._node_type).astype(np.int64)
        positions = np.arange(len(nodes))
        gains = np.zeros(len(nodes))
        for depth, (level, stats) in enumerate(zip(levels, self._judge(levels))):
            keys = self._keys(nodes, requests, f"word{depth}", positions)
            nodes = pd.Index(level["contexts"]).get_indexer(keys)
            matched = np.flatnonzero(nodes >= 0)
            positions = positions[matched]
            nodes = nodes[matched]
            keys = self._keys(nodes, requests, "token", positions)
            successors = pd.Index(level["successors"]).get_indexer(keys)
            gains[positions] += (
                stats["backoff"][nodes] + np.append(stats["gain"], 0.0)[successors]
            )
        return gains


@dataclass(frozen=True)
class LanguageModel:
    """A suffix tree: the ``pairs`` and ``nodes`` of its trunk, and a ``table`` of its branches.

    A text's score is its unigram score plus the gains of its tokens. If a retained context has seen
    the next token, its estimate replaces the parent's. Otherwise its backoff weight is applied.
    """

    pairs: _Pairs
    nodes: _Arrays
    branches: _BranchRouter
    table: DataFrame
    train_tokens: int
    settings: TreeSettings
    root_total: float
    train_scores: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: TreeSettings = TreeSettings(),
        with_scores: bool = False,
    ) -> "LanguageModel":
        """Fit the model on each full ``text``, as ASCII-lowercased words plus one end token.

        A null text is treated as empty, and rows are not deduplicated. A model fitted on no
        documents contains only the unknown token, with probability one.

        ``with_scores`` sets ``train_scores`` to what :meth:`score` would return for ``docs``,
        without tokenising and shuffling them again.
        """
        docs = docs if with_scores else docs.select("text")
        id_column = unused_column_name(docs)
        path = new_scratch_dir(docs.sparkSession, "suffix-tree")

        def sum_evidence(_: _Arrays, pairs: _Arrays) -> _Arrays:
            # A pair can span many slices, so weight its evidence by this slice's share of its count.
            positions, ratios = _trunk_log_ratios(pairs, trunk, estimator)
            n = pairs["n"][positions]
            n_suffix = pairs["n"][pairs["suffix"][positions]]
            inverse, nodes = pd.factorize(pairs["node"][positions])
            share = pairs["here"][positions] / n
            evidence = estimator.evidence(n, n_suffix, ratios)
            sums = {
                name: np.bincount(inverse, share * terms)
                for name, terms in evidence.items()
            }
            return {
                "node": nodes,
                **{name: s.astype(np.float64) for name, s in sums.items()},
            }

        with ExitStack() as stack:
            with _tokenise_corpus(docs, id_column) as (
                rows,
                corpus,
            ), ExitStack() as response_stack:
                rows = store(rows, f"{path}/rows") if with_scores else None
                total = _count_tokens(corpus)
                corpus = _coalesce_small_partitions(corpus, total)
                n_buckets = choose_bucket_count(docs.sparkSession, total)
                hot_threshold = max(
                    total / n_buckets / 2,
                    total * settings.hot_frequency,
                    settings.min_count,
                )
                trunk = _Trunk.find(corpus, hot_threshold, total, settings.max_depth)
                pairs, responses = _Pairs.count(
                    corpus, trunk, n_buckets, f"{path}/pairs", response_stack
                )
                root_total = total + settings.pseudo_count * (pairs.n_words + 1)
                estimator = _Estimator(settings, total, root_total)
                corpus = pairs.attach(
                    corpus, total, sum_evidence, _EVIDENCE_SCHEMA, stack, responses
                )

            node_totals = (
                _totals(corpus.select(F.inline("summary")), "node")
                .toArrow()
                .sort_by("node")
            )
            sums = {
                name: node_totals[name].to_numpy() for name in node_totals.column_names
            }
            counts = np.append(root_total, sums["count"])
            branches = _BranchRouter(
                estimator, trunk.depths, counts, n_buckets, pairs.id_bits
            )
            wave_results = [
                _store_levels_and_gains(
                    branches.grow(corpus, wave, with_scores), f"{path}/{wave.number}"
                )
                for wave in Wave.plan(total, _TOKEN_WAVES)
            ]
            table = union_by_name(levels for levels, _ in wave_results)

            stats = estimator.judge(
                sums, counts[trunk.parents[1:]], trunk.depths[1:] == 1
            )
            retained = np.append(True, stats["diverges"])
            retained[
                table.select(F.explode("stems")).distinct().toArrow()[0].to_numpy()
            ] = True
            for _ in range(settings.max_depth):
                retained[trunk.parents[retained]] = True
            nodes = {
                name: np.append(0.0, stats[name]) for name in ("backoff", "offset")
            }
            nodes["retained"] = retained

            scores = None
            if with_scores:
                trunk_sums = store(
                    _trunk_sums(corpus, trunk, nodes, estimator), f"{path}/trunk"
                )
                scores = _attach_scores(
                    rows,
                    id_column,
                    [trunk_sums, *(gains for _, gains in wave_results)],
                    estimator,
                )

        return cls(pairs, nodes, branches, table, total, settings, root_total, scores)

    def contexts(self) -> DataFrame:
        """Return the retained non-root contexts, with ``ngram`` and ``parent`` as hashes."""
        trunk, branches = self.pairs.trunk, self.branches
        trunk_hashes = trunk.hashes.to_numpy()

        def list_bucket_contexts(model_rows: pa.Table) -> pa.Table:
            parts, hashes = [], trunk_hashes
            for level in _deserialise_rows(model_rows.sort_by("level")):
                parents = hashes[level["contexts"] >> branches.id_bits]
                hashes = _extend_context_hashes(
                    parents, branches.words(level["contexts"])
                )
                parts.append(pa.table([hashes, parents, level["count"]], names))
            return pa.concat_tables(parts)

        names = ["ngram", "parent", "count"]
        schema = "ngram long, parent long, count long"
        trunk_rows = pa.table(
            [
                trunk_hashes,
                trunk_hashes[trunk.parents],
                branches.trunk_counts.astype(np.int64),
            ],
            names,
        )
        trunk_rows = trunk_rows.filter(self.nodes["retained"])[1:].to_pylist()
        buckets = self.table.select("bucket", "level", "contexts", "count").groupBy(
            "bucket"
        )
        branch_df = buckets.applyInArrow(list_bucket_contexts, schema)
        return union_by_name(
            [self.table.sparkSession.createDataFrame(trunk_rows, schema), branch_df]
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace each row's ``text`` with score columns, overwriting columns of the same names.

        ``n_tokens`` includes the end token, so it is 1 for a null or blank text. ``n_known`` counts
        those seen among the ``train_tokens``. ``score`` is the log10 probability of the whole text,
        and ``base_score`` is the same under the unigram model. Rows need no id and may be
        duplicated. Empty input gives an empty result.
        """
        id_column = unused_column_name(docs)
        path = new_scratch_dir(docs.sparkSession, "scores")
        trunk = self.pairs.trunk
        nodes = self.nodes
        estimator = self.branches.estimator
        sum_trunk = partial(_sum_trunk, trunk, nodes, estimator)

        with ExitStack() as stack:
            with _tokenise_corpus(docs, id_column) as (rows, corpus):
                rows, n_tokens = store(rows, f"{path}/rows"), _count_tokens(corpus)
                corpus = self.pairs.attach(
                    corpus, n_tokens, sum_trunk, _SUMS_SCHEMA, stack
                )

            parts = [store(corpus.select(F.inline("summary")), f"{path}/trunk")]
            for wave in Wave.plan(n_tokens, _TOKEN_WAVES):
                gains_df = self.branches.gains(corpus, n_tokens, self.table, wave)
                parts.append(store(gains_df, f"{path}/{wave.number}"))

        return _attach_scores(rows, id_column, parts, estimator)


def _store_levels_and_gains(
    wave_df: DataFrame, path: str
) -> tuple[DataFrame, DataFrame | None]:
    """Write a wave's levels and its gains, if present, to separate tables."""
    if "gain" not in wave_df.columns:
        return store(wave_df, path, _NO_COMPRESSION), None
    with stored_meanwhile(wave_df, _NO_COMPRESSION) as staged_df:
        levels = staged_df.where("level IS NOT NULL").drop("row", "gain")
        gains = _sum_gains(
            staged_df.where("level IS NULL").select("bucket", "row", "gain")
        )
        return store(levels, f"{path}/levels", _NO_COMPRESSION), store(
            gains, f"{path}/gains"
        )


def _sum_trunk(
    trunk: _Trunk,
    nodes: _Arrays,
    estimator: _Estimator,
    tokens: _Arrays,
    pairs: _Arrays,
) -> _Arrays:
    """Sum the score terms from the root and the hot contexts for each text in a slice."""
    positions, ratios = _trunk_log_ratios(pairs, trunk, estimator)
    gains = nodes["backoff"][pairs["node"]]
    depths = trunk.depths[pairs["node"]]
    gains[positions] += ratios + nodes["offset"][pairs["node"][positions]]
    gains[~nodes["retained"][pairs["node"]]] = 0.0
    unigram_counts = pairs["n"][pairs["suffix"]]
    for depth in range(2, trunk.depths[-1] + 1):
        suffixes = pairs["suffix"][depths == depth]
        gains[depths == depth] += gains[suffixes]
        unigram_counts[depths == depth] = unigram_counts[suffixes]
    log_ratio_to_unknown = np.log10(
        unigram_counts / estimator.settings.pseudo_count + 1
    )
    metrics = {
        "known": 1.0 * (unigram_counts > 0),
        "over_unknown": log_ratio_to_unknown,
        "gain": gains,
    }
    sums = {"row": tokens["rows"], "n_tokens": tokens["lengths"] - 1}
    starts = np.cumsum(tokens["lengths"]) - tokens["lengths"]
    for metric, values in metrics.items():
        terms = values[pairs["longest"]]
        terms[starts] = 0.0
        sums[metric] = np.add.reduceat(terms, starts)
    return sums


def _trunk_sums(
    corpus: DataFrame, trunk: _Trunk, nodes: _Arrays, estimator: _Estimator
) -> DataFrame:
    """Apply :func:`_sum_trunk` to slices that already have their pairs attached."""

    def sum_slice(enriched: _Arrays) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(_sum_trunk(trunk, nodes, estimator, enriched, enriched))

    return _map_slices(corpus.drop("summary", "word"), sum_slice, _SUMS_SCHEMA)


def _token_row_indices(tokens: _Arrays, places: np.ndarray) -> np.ndarray:
    """Return the row of each token at ``places``, as an offset from the slice's first row."""
    ends = np.searchsorted(places, np.cumsum(tokens["lengths"]))
    return np.repeat(
        (tokens["rows"] - tokens["slice"]).astype(np.int32), np.diff(ends, prepend=0)
    )


def _sum_gains(responses: DataFrame) -> DataFrame:
    """Sum ``gain`` by ``row`` over the response packets from the branches."""

    def sum_bucket(packets: pa.Table) -> pa.Table:
        inverse, rows = pd.factorize(unpack(packets, "row"))
        gains = np.bincount(inverse, unpack(packets, "gain", np.float64))
        return pa.table({"row": rows, "gain": gains})

    return responses.groupBy("bucket").applyInArrow(sum_bucket, "row long, gain double")


def _attach_scores(
    rows: DataFrame, row: str, partial_sums: list[DataFrame], estimator: _Estimator
) -> DataFrame:
    """Join the scores computed from ``partial_sums`` to ``rows``, dropping the id column ``row``."""
    sums_column = unused_column_name(rows)
    sums = F.col(sums_column)
    unknown_log_prob = float(
        np.log10(estimator.settings.pseudo_count / estimator.root_total)
    )
    base_score = sums["n_tokens"] * unknown_log_prob + sums["over_unknown"]
    scores = {
        "n_tokens": sums["n_tokens"],
        "n_known": sums["known"].cast("long"),
        "train_tokens": F.lit(estimator.train_tokens).cast("long"),
        "base_score": base_score,
        "score": base_score + sums["gain"] / float(np.log(10)),
    }
    joined_df = look_up(
        rows,
        _totals(union_by_name(partial_sums), "row"),
        {"row": F.col(row)},
        sums_column,
    )
    return joined_df.withColumns(scores).drop(row, sums_column)


@contextmanager
def _tokenise_corpus(
    docs: DataFrame, row: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the documents with ``text`` replaced by a ``row`` id, and a table of tokenised slices.

    ``vocabulary`` holds the boundary hash followed by the hashes of the slice's distinct words.
    ``ids`` holds each token's vocabulary index, with a boundary token at both ends of each text.
    Both tables are materialised in one pass and are available until the block exits. A slice is
    stored on the first of its ``rows``, and uses that row's id as its ``slice`` id.
    """

    def encode_slice(texts: pa.Array) -> _Arrays:
        # Pad with spaces so the split yields exactly two empty strings per text: its boundaries.
        space = pa.scalar(" ", texts.type)
        token_lists = pc.ascii_split_whitespace(
            pc.binary_join_element_wise(space, space, texts)
        )
        words = token_lists.flatten().dictionary_encode()
        word_bytes = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocabulary = np.fromiter(
            map(xxh64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        vocabulary[0] = _BOUNDARY
        lengths = pc.list_value_length(token_lists).to_numpy()
        return {
            "lengths": lengths,
            "vocabulary": vocabulary,
            "ids": words.indices.to_numpy(),
        }

    def encode(
        input_batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        prime_allocator()
        for rows, texts in input_batches:
            # Keep batches whole: larger slices deduplicate more words and fill larger packets.
            for chunk in batches.slice_batches([texts], 2 * batches.BATCH_BYTES):
                tokens = encode_slice(pc.ascii_lower(chunk))
                row_ids = rows[: len(chunk)].to_numpy()
                rows = rows[len(chunk) :]
                fields = _serialise_row(
                    rows=row_ids, **tokens, n_tokens=len(tokens["ids"]) - len(chunk)
                )
                first_row = batches.make_struct_array(**fields)
                yield pa.concat_arrays(
                    [first_row, pa.nulls(len(chunk) - 1, first_row.type)]
                )

    batches.limit_batch_bytes(docs.sparkSession)
    indexed_df = docs.withColumn(row, F.monotonically_increasing_id())
    schema = "rows binary, lengths binary, vocabulary binary, ids binary, n_tokens long"
    tokens_column = unused_column_name(indexed_df)
    tokens = F.arrow_udf(encode, schema)(row, batches.sanitise_text("text"))
    with stored_meanwhile(
        indexed_df.withColumn(tokens_column, tokens).drop("text"), _NO_COMPRESSION
    ) as staged_df:
        slices = staged_df.select(f"{tokens_column}.*", F.col(row).alias("slice"))
        yield staged_df.drop(tokens_column), slices.where("n_tokens IS NOT NULL")


def _count_tokens(corpus: DataFrame) -> int:
    return corpus.agg(F.sum("n_tokens")).first()[0] or 0


def _coalesce_small_partitions(corpus: DataFrame, n_tokens: int) -> DataFrame:
    """Coalesce small partitions, as starting a Python task costs as much as processing a slice."""
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    return corpus.coalesce(cores * (1 + n_tokens // (cores * _TOKENS_PER_TASK)))


def _map_slices(
    corpus: DataFrame, func: Callable[[_Arrays], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of a tokenised corpus and return the rows it yields."""

    def map_partition(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in input_batches:
            for tokens in _deserialise_rows(batch):
                yield from func(tokens)

    return corpus.mapInArrow(map_partition, schema)


def _meet(
    requests: DataFrame, model_df: DataFrame, records_per_bucket: int
) -> PandasCogroupedOps:
    """Cogroup request packets with the model's rows by bucket.

    If the scored corpus is much larger than the training corpus, the requests are salted by slice
    and the model's rows are replicated for each salt value.
    """
    n_replicas = choose_replication_factor(records_per_bucket)
    requests = requests.withColumn("copy", F.pmod(F.hash("slice"), F.lit(n_replicas)))
    model_df = model_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    return requests.groupBy("bucket", "copy").cogroup(
        model_df.groupBy("bucket", "copy")
    )


def _build_rank_responses(
    requests: pa.Table, ranks: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build a response per packet, with each hash's 1-based ``rank`` in the bucket and count."""
    offsets = np.append(
        0, np.cumsum(pc.binary_length(requests["hash"]).to_numpy() // 8)
    )
    columns = {"rank": ranks.astype(np.int32), "n": np.append(0, counts)[ranks]}
    packed = {
        name: to_packet_column(values, offsets) for name, values in columns.items()
    }
    return pa.table(
        {"bucket": requests["bucket"], **packed, "slice": requests["slice"]}
    )


def _with_slice_id(packets: pa.RecordBatch, tokens: _Arrays) -> pa.RecordBatch:
    return packets.append_column(
        "slice", pa.array(np.full(len(packets), tokens["slice"], np.int64))
    )


def _packet_schema_with_slice_id(*columns: str) -> str:
    return f"{packet_schema(*columns)}, slice long"


def _serialise_row(**values: np.ndarray | int) -> dict[str, list]:
    """Serialise values as the columns of a single row, compressing integer arrays."""
    return {k: [compress(v) if np.ndim(v) else v] for k, v in values.items()}


def _deserialise_rows(rows: pa.Table | pa.RecordBatch) -> Iterator[_Arrays]:
    """Deserialise each row written by :func:`_serialise_row`."""
    for row in rows.to_pylist():
        yield {k: decompress(v) if isinstance(v, bytes) else v for k, v in row.items()}


def _context_lengths(lengths: np.ndarray, max_depth: int) -> np.ndarray:
    """Return the number of tokens that precede each token in its text, capped at ``max_depth``."""
    n_preceding = np.full(lengths.sum(), max_depth, np.int16)
    starts = np.cumsum(lengths) - lengths
    for position in range(max_depth):
        n_preceding[starts[lengths > position] + position] = position
    return n_preceding


def _trunk_log_ratios(
    pairs: _Arrays, trunk: _Trunk, estimator: _Estimator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and log ratios of the hot-context pairs seen in training."""
    positions = np.flatnonzero((pairs["node"] != _ROOT) & (pairs["n"] > 0))
    n = pairs["n"][positions]
    n_suffix = pairs["n"][pairs["suffix"][positions]]
    return positions, estimator.log_ratios(
        n, n_suffix, trunk.depths[pairs["node"][positions]] == 1
    )


def _extend_context_hashes(contexts: np.ndarray | int, words: np.ndarray) -> np.ndarray:
    """Return the hash of each context extended by one word."""
    return splitmix64(contexts + _HASH_MULTIPLIER * words).view(np.int64)


def _tally(keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted unique keys, inverse indices and counts. Keys must be non-negative."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True, return_counts=True)
    # Sorting keys with their indices packed into the low bits is several times faster than argsort.
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    keys = packed >> index_bits
    is_first = keys != np.append(-1, keys[:-1])
    starts = np.flatnonzero(is_first)
    inverse = np.empty_like(keys)
    inverse[packed & (2**index_bits - 1)] = np.cumsum(is_first) - 1
    return keys[starts], inverse, np.diff(starts, append=len(keys))


def _totals(df: DataFrame, *keys: str) -> DataFrame:
    value_columns = df.drop(*keys).columns
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_columns))
