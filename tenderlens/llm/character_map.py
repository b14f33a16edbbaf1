"""Byte-level transducer for SentencePiece normalisation rules, such as NFKC."""

import numpy as np

# Sentinel byte that never occurs in valid UTF-8, so no rule can match it.
NO_CHARACTER = b"\xff"


class CharacterMap:
    """Deterministic automaton that matches rule patterns and emits replacements at final states.

    The model file stores the trie size in bytes, then a double-array trie (Aoe, 1989), then the
    null-terminated replacements. The transition from state ``s`` on byte ``b`` is the unit at
    index ``s ^ b``, provided that unit's label is ``b``.
    """

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_size // 4, offset=4).astype(
            np.int64
        )
        self.labels = units & 0x800000FF
        self.targets = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self.ends_rule = (units & 0x100) > 0
        self.outputs = units & 0x7FFFFFFF
        self.replacements = charsmap[4 + trie_size :]

    def rewrite(self, text: bytes) -> bytes:
        """Apply the rules using leftmost-longest matching, leaving unmatched text unchanged."""
        starts, stops, outputs = (
            column.tolist() for column in self._longest_matches(text)
        )
        parts, position = [], 0
        for start, stop, output in zip(starts, stops, outputs):
            if start >= position:
                replacement = self.replacements[
                    output : self.replacements.index(0, output)
                ]
                parts += [text[position:start], replacement]
                position = stop
        return b"".join([*parts, text[position:]])

    def _longest_matches(
        self, text: bytes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the longest match at every offset at once; most candidates fail on the first byte."""
        data = np.frombuffer(text + NO_CHARACTER, np.uint8)
        stops, outputs = np.zeros((2, len(text)), np.int32)
        starts = np.arange(len(text))
        states = self.targets[0]
        length = 0
        while len(starts):
            next_bytes = data[starts + length]
            transitions = states ^ next_bytes
            is_valid = self.labels[transitions] == next_bytes
            starts = starts[is_valid]
            transitions = transitions[is_valid]
            length = length + 1
            states = self.targets[transitions]
            is_final = self.ends_rule[transitions]
            stops[starts[is_final]] = starts[is_final] + length
            outputs[starts[is_final]] = self.outputs[states[is_final]]
        match_starts = np.flatnonzero(stops)
        return match_starts, stops[match_starts], outputs[match_starts]
