"""SentencePiece encoding and decoding of full documents, without a shuffle."""

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    limit_batch_bytes,
    make_struct_array,
    text_udf,
)
from tenderlens.llm.frames import with_struct_fields
from tenderlens.llm.piece_model import BYTE, CONTROL, UNKNOWN, PieceModel
from tenderlens.llm.transducer import SPACE_MARK, Lexicon, Normaliser

UNKNOWN_SURFACE = " ⁇ "

# Each task caches the encodings of the first short spans it sees, which include the common ones.
_MAX_CACHED_SPANS = 300_000
_MAX_CACHED_SPAN_BYTES = 64


class PieceTokenizer:
    """A compiled SentencePiece model that encodes and decodes batches of texts."""

    def __init__(self, model: PieceModel):
        self.normaliser = Normaliser(model)
        self.lexicon = Lexicon(model)
        self.paths: dict[bytes, bytes] = {}
        self.unknown_id = model.kinds.index(UNKNOWN)
        self.is_control = np.array(model.kinds) == CONTROL
        # Store each piece's surface bytes twice: its mid-text form, then its start-of-text form.
        strip_prefix = model.adds_prefix or model.squeezes_spaces
        leading_texts = [
            text.removeprefix(SPACE_MARK if strip_prefix else "")
            for text in model.texts
        ]
        self.surfaces = pa.array(
            map(_surface_bytes, model.texts + leading_texts, model.kinds * 2)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at boundaries that no piece can cross, and encode each distinct span once."""
        data, offsets = self.normaliser.apply(texts)
        boundaries = self.lexicon.cuts(data, offsets)
        spans = from_byte_buffer(data, boundaries).dictionary_encode()
        distinct_spans = spans.dictionary.to_numpy(zero_copy_only=False)
        paths = pa.array(list(map(self._path, distinct_spans)), pa.large_binary())
        packed_ids, byte_offsets = to_byte_buffer(paths.take(spans.indices))
        ids = packed_ids.view(np.intc)
        token_offsets = (
            byte_offsets[np.searchsorted(boundaries, offsets)] // ids.itemsize
        )
        return pa.ListArray.from_arrays(pa.array(token_offsets, pa.int32()), ids)

    def decode(self, encodings: pa.ListArray) -> pa.Array:
        vocab_size = len(self.is_control)
        ids = encodings.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.unknown_id)
        lengths = encodings.value_lengths().fill_null(0).to_numpy()
        non_control_indices = np.flatnonzero(~self.is_control[ids])
        offsets = np.searchsorted(
            non_control_indices, np.concatenate([[0], np.cumsum(lengths)])
        )
        ids = ids[non_control_indices]
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        data, byte_offsets = to_byte_buffer(self.surfaces.take(ids))
        texts = from_byte_buffer(data, byte_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def count(self, texts: pa.Array) -> np.ndarray:
        return self.encode(texts).value_lengths().to_numpy()

    def _path(self, span: bytes) -> bytes:
        path = self.paths.get(span)
        if path is None:
            path = array("i", self.lexicon.shortest_path(span.decode())).tobytes()
            if (
                len(span) <= _MAX_CACHED_SPAN_BYTES
                and len(self.paths) < _MAX_CACHED_SPANS
            ):
                self.paths[span] = path
        return path


def encode(docs: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Tokenize each ``text`` in full, adding or replacing ``ids``, ``n_tokens`` and ``round_trip``.

    ``ids`` matches SentencePiece's output and ``n_tokens`` is its length. Control strings such as
    ``</s>`` are treated as plain text. ``round_trip`` indicates whether decoding restores the text;
    it is false only when the model is lossy, through normalisation or by treating a literal U+2581
    as a space. Null and empty texts produce no ids. Rows are processed independently, so
    duplicates are preserved, and empty input returns an empty result.
    """

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        n_tokens = ids.value_lengths().cast(pa.int64())
        is_lossless = pc.equal(tokenizer.decode(ids), texts)
        return make_struct_array(ids=ids, n_tokens=n_tokens, round_trip=is_lossless)

    schema = "ids array<int>, n_tokens long, round_trip boolean"
    return with_struct_fields(docs, text_udf(encode_batch, schema, "text"))


def decode(encoded: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Decode each row's ``ids`` into ``text``.

    Null and empty lists decode to an empty string. Control ids are skipped, and null or
    out-of-vocabulary ids decode as the unknown piece. Invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    limit_batch_bytes(encoded.sparkSession)
    return encoded.withColumn("text", F.arrow_udf(decode_batch, "string")("ids"))


def _surface_bytes(text: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(text[1:-1], 16)])
    return (
        UNKNOWN_SURFACE if kind == UNKNOWN else text.replace(SPACE_MARK, " ")
    ).encode()
