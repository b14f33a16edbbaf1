"""Read the vocabulary and settings from a SentencePiece model file."""

import os
import struct
from collections import defaultdict
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

DEFAULT_MODEL = "piece_bpe_32k.model"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Protobuf field numbers for the model, piece, trainer and normaliser messages, respectively.
_PIECES = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """The text, score and type of each piece, indexed by id, plus the normalisation settings."""

    texts: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_prefix: bool
    squeezes_spaces: bool
    character_map: bytes

    @classmethod
    def read(cls, path: str | Path | None = None) -> "PieceModel":
        """Read a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        Supports unigram and BPE models with byte fallback and any normalisation rules. Unsupported
        models raise ``ValueError`` to avoid tokenizing differently from how they were trained.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        model = _parse_protobuf_fields(path.read_bytes())
        trainer = _parse_singular_fields(b"".join(model[_TRAINER]))
        normaliser = _parse_singular_fields(b"".join(model[_NORMALISER]))
        pieces = [_parse_singular_fields(piece) for piece in model[_PIECES]]
        kinds = [piece.get(_KIND, NORMAL) for piece in pieces]
        features = {
            "a word or character model": trainer.get(_MODEL_TYPE, UNIGRAM)
            not in (UNIGRAM, BPE),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "no byte fallback": kinds.count(BYTE) != 256,
            "rules for decoding": _parse_singular_fields(
                b"".join(model[_DENORMALISER])
            ).get(_CHARACTER_MAP),
            "unescaped spaces": not normaliser.get(_ESCAPE_SPACES, True),
            "user-defined or unused pieces": USER_DEFINED in kinds or UNUSED in kinds,
        }
        if unsupported := [feature for feature, is_used in features.items() if is_used]:
            raise ValueError(f"Not supported in {path}: {', '.join(unsupported)}.")
        return cls(
            texts=[piece[_TEXT].decode() for piece in pieces],
            scores=[piece.get(_SCORE, 0.0) for piece in pieces],
            kinds=kinds,
            is_bpe=trainer.get(_MODEL_TYPE) == BPE,
            adds_prefix=bool(normaliser.get(_ADD_PREFIX, True)),
            squeezes_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
            character_map=normaliser.get(_CHARACTER_MAP, b""),
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a text-to-id mapping for pieces of the given type."""
        return {
            text: id_ for id_, text in enumerate(self.texts) if self.kinds[id_] == kind
        }


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integers, floats and bytes, keyed by field number."""
    stream = BytesIO(message)
    fields = defaultdict(list)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while stream.tell() < len(message):
        match divmod(read_varint(), 8):
            case number, 0:
                fields[number].append(read_varint())
            case number, 2:
                fields[number].append(stream.read(read_varint()))
            case number, 5:
                fields[number].extend(struct.unpack("<f", stream.read(4)))
            case _:
                raise ValueError("The file is not a SentencePiece model.")
    return fields


def _parse_singular_fields(message: bytes) -> dict[int, int | float | bytes]:
    return {
        number: values[-1] for number, values in _parse_protobuf_fields(message).items()
    }
