"""A SentencePiece model compiled into weighted finite-state transducers.

The encoding of a text is the output of the shortest path, in the tropical semiring, through

    text  o  CharacterMap  o  Normaliser  o  Lexicon  o  MergeOrderAcceptor

A unigram model only needs negative log probabilities as the lexicon's arc weights. BPE scores
are merge ranks, and minimising their sum does not give the BPE encoding. However, a piece sequence
is a valid BPE encoding if and only if every adjacent pair is (Berglund and van der Merwe, 2023),
so an acceptor that tracks the last piece read leaves only the correct path with a finite weight.
"""

from collections.abc import Mapping
from heapq import heappop, heappush
from itertools import pairwise
from math import inf
from sys import intern

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenderlens.llm.batches import to_byte_buffer
from tenderlens.llm.character_map import NO_CHARACTER, CharacterMap
from tenderlens.llm.piece_model import BYTE, NORMAL, PieceModel

SPACE_MARK = "▁"

# Extra cost of an out-of-vocabulary character, relative to the rarest piece.
_FALLBACK_PENALTY = 10.0
_MAX_CACHED_PAIRS = 300_000


class Normaliser:
    """A deterministic byte-level transducer that escapes, prepends and collapses spaces.

    It runs on the output of the model's character map, if the model has one.
    """

    START, IN_WORD, AFTER_SPACE = range(3)

    def __init__(self, model: PieceModel):
        mark = SPACE_MARK.encode()
        self.character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self.squeezes = model.squeezes_spaces
        # When collapsing spaces, defer emitting a space until the next word starts.
        prefixes = {
            self.START: mark if model.adds_prefix else b"",
            self.IN_WORD: b"",
            self.AFTER_SPACE: mark if self.squeezes else b"",
        }
        outputs = [
            [prefix + bytes([byte]) for byte in range(256)]
            for prefix in prefixes.values()
        ]
        for state, prefix in prefixes.items():
            outputs[state][ord(" ")] = b"" if self.squeezes else prefix + mark
            outputs[state][ord(NO_CHARACTER)] = b"" if self.squeezes else prefix
        self.outputs = pa.array(sum(outputs, []), pa.large_binary())

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes and offsets of the normalised texts.

        The state depends only on the previous byte, so the transitions are vectorised.
        """
        data, offsets = to_byte_buffer(self._rewritten(texts))
        states = np.full(len(data) + 1, self.IN_WORD, np.uint16)
        states[1:][data == ord(" ")] = self.AFTER_SPACE
        states[offsets] = self.START
        normalised, output_offsets = to_byte_buffer(
            self.outputs.take(states[:-1] * 256 + data)
        )
        return normalised, output_offsets[offsets]

    def _rewritten(self, texts: pa.Array) -> pa.Array:
        """Apply the character map, and trim both ends if the model collapses spaces."""
        if self.character_map:
            encoded = texts.cast(pa.large_binary()).to_pylist()
            rewritten = list(map(self.character_map.rewrite, encoded))
            if not self.squeezes:
                # Unlike an empty input, a text that the rules reduce to empty keeps the prefix.
                padded = [
                    new or (old and NO_CHARACTER)
                    for old, new in zip(encoded, rewritten)
                ]
                return pa.array(padded, pa.large_binary())
            texts = pa.array(rewritten, pa.large_string())
        if self.squeezes:
            return pc.utf8_rtrim(pc.ascii_ltrim(texts, " "), " " + SPACE_MARK)
        return texts


class MergeOrderAcceptor:
    """An acceptor of valid BPE piece sequences. Its state is the last piece read.

    There is an arc for every pair of pieces, so arc weights are computed lazily and cached.
    """

    def __init__(self, ranks: Mapping[str, float], ids: Mapping[str, int]):
        self.ranks = ranks
        self.histories = {id_: self._history(text) for text, id_ in ids.items()}
        self.weights = {}

    def weight(self, left: int | None, right: int | None) -> float:
        """Return 0 if the pieces form a valid BPE pair or either is None, otherwise infinity."""
        if left is None or right is None:
            return 0.0
        cache_key = left << 32 | right
        weight = self.weights.get(cache_key)
        if weight is None:
            if len(self.weights) >= _MAX_CACHED_PAIRS:
                self.weights.clear()
            weight = self.weights[cache_key] = (
                0.0 if self._stay_apart(left, right) else inf
            )
        return weight

    def _history(self, text: str) -> list[tuple[str, str, float]] | None:
        """Return (first symbol, last symbol, next merge rank) for each step that builds a piece.

        Return None if the merges cannot produce the piece.
        """
        symbols, steps = list(map(intern, text)), []
        while len(symbols) > 1:
            ranks = [self.ranks.get(a + b, inf) for a, b in pairwise(symbols)]
            index = ranks.index(min(ranks))
            if ranks[index] == inf:
                return None
            steps.append((symbols[0], symbols[-1], ranks[index]))
            symbols[index : index + 2] = [intern(symbols[index] + symbols[index + 1])]
        return [*steps, (text, text, inf)]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE builds both pieces without merging across their boundary."""
        left_steps = iter(self.histories[left])
        right_steps = iter(self.histories[right])
        (_, last, left_rank), (first, _, right_rank) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_rank = self.ranks.get(last + first, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            if left_rank <= right_rank:
                _, last, left_rank = next(left_steps)
            else:
                first, _, right_rank = next(right_steps)


class Lexicon:
    """A transducer from characters to ids, built as a trie of pieces that loops back to its root.

    At the end of each piece, a weighted epsilon arc emits the piece id and returns to the start
    state. An out-of-vocabulary character loops at the start and emits its byte ids (byte fallback).
    """

    def __init__(self, model: PieceModel):
        ids = model.ids_of(NORMAL)
        costs = {text: -model.scores[id_] for text, id_ in ids.items()}
        self.merge_order = MergeOrderAcceptor(costs, ids) if model.is_bpe else None
        weights = dict.fromkeys(costs, 0.0) if model.is_bpe else costs
        self.byte_ids = {
            int(text[1:-1], 16): id_ for text, id_ in model.ids_of(BYTE).items()
        }
        self.fallback_weight = (
            0.0 if model.is_bpe else max(costs.values()) + _FALLBACK_PENALTY
        )
        self.characters = {text for text in ids if len(text) == 1}

        self.arcs: list[dict[str, int]] = [{}]
        self.exits: dict[int, tuple[int, float]] = {}
        # For each byte pair, whether a single lattice arc can span both bytes.
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[:, 0x80:0xC0] = True
        for text, id_ in ids.items():
            if not self.merge_order or self.merge_order.histories[id_]:
                self.exits[self._add_path(text)] = (id_, weights[text])

    def _add_path(self, text: str) -> int:
        state = 0
        for character in text:
            state = self.arcs[state].setdefault(character, len(self.arcs))
            if state == len(self.arcs):
                self.arcs.append({})
        for pair in pairwise(text.encode()):
            self.joinable[pair] = True
        return state

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return safe split offsets, where every path passes through the start state."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def shortest_path(self, text: str) -> list[int]:
        """Compose normalised text with the lexicon and return the ids on the shortest path.

        Uses Dijkstra's algorithm with lazy composition, so only visited states are built. Ties go
        to the path furthest into the text. States are keyed by text position alone, since the
        merge order accepts a single sequence for any prefix.
        """
        arcs = self.arcs
        exits = self.exits
        merge_order = self.merge_order
        backpointers: dict[int, tuple[int, int | None]] = {}
        frontier = [(0.0, 0, 0, None, None)]
        while True:
            distance, neg_pos, start, prev_id, last_id = heappop(frontier)
            pos = -neg_pos
            if pos in backpointers or (
                merge_order and merge_order.weight(prev_id, last_id) == inf
            ):
                continue
            backpointers[pos] = (start, last_id)
            if pos == len(text):
                return self._output(text, backpointers)
            if text[pos] not in self.characters:
                fallback = (
                    distance + self.fallback_weight,
                    neg_pos - 1,
                    pos,
                    last_id,
                    None,
                )
                heappush(frontier, fallback)
            state = 0
            for i in range(pos, len(text)):
                if not (state := arcs[state].get(text[i])):
                    break
                if state in exits:
                    id_, weight = exits[state]
                    heappush(frontier, (distance + weight, -1 - i, pos, last_id, id_))

    def _output(
        self, text: str, backpointers: Mapping[int, tuple[int, int | None]]
    ) -> list[int]:
        reversed_ids, pos = [], len(text)
        while pos:
            pos, id_ = backpointers[pos]
            if id_ is None:
                reversed_ids += [
                    self.byte_ids[byte] for byte in reversed(text[pos].encode())
                ]
            else:
                reversed_ids.append(id_)
        return reversed_ids[::-1]
