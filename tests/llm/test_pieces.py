"""Test the transducer-based tokenizer for SentencePiece parity and exact round trips."""

import os
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tenderlens.llm import pieces, queries
from tenderlens.llm.piece_model import DEFAULT_MODEL, PieceModel
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

# Protobuf messages that each override one setting when appended to a model file.
AS_UNIGRAM = b"\x12\x02\x18\x01"
AS_WORD_MODEL = b"\x12\x02\x18\x03"
WITHOUT_PREFIX = b"\x1a\x02\x18\x00"
SQUEEZING = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def model_bytes() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model_bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model_bytes)


def build_tokenizer(model_proto: bytes, model_dir: Path) -> pieces.PieceTokenizer:
    (model_dir / "changed.model").write_bytes(model_proto)
    return pieces.PieceTokenizer(PieceModel.read(model_dir / "changed.model"))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text("aeinst ▁\n\r.=-*é我们𝔘", max_size=80), min_size=1))
def test_encode_and_decode_match_sentencepiece(tokenizer, library, texts):
    expected = [library.encode(text) for text in texts]
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_merge_order_matches_sentencepiece_on_random_pieces(tokenizer, library):
    rng = Random(5)
    texts = [library.decode(rng.sample(range(259, 32_000), 6)) for _ in range(3000)]
    texts += [text.replace(" ", "") for text in texts] + [
        " " * n + "a" * n for n in range(70)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize(
    "change", [WITHOUT_PREFIX, SQUEEZING, WITHOUT_PREFIX + SQUEEZING]
)
def test_normaliser_respects_model_settings(model_bytes, tmp_path, change):
    texts = ["", "  ", "a", " a", "  a  b c   ", "a\n b ", "a ▁ "]
    reference = SentencePieceProcessor(model_proto=model_bytes + change)
    tokenizer = build_tokenizer(model_bytes + change, tmp_path)
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize("change", [b"", SQUEEZING])
@pytest.mark.parametrize("rules", ["nfkc", "nmt_nfkc_cf"])
def test_character_map_normalisation_matches_sentencepiece(
    model_bytes, tmp_path, rules, change
):
    model_proto = (
        model_bytes
        + SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
        + change
    )
    # Characters that normalisation composes, decomposes, folds, removes or replaces with spaces.
    edge_case_chars = (
        "aeAE \t\n\0\1\u00a0\u200b\u0301\u0302\u0323\u1100\u1161\u11a8ﬁ½Ａｶﾞ¨ﷺ▁😀"
    )
    rng = Random(3)
    texts = [
        "".join(rng.choices(edge_case_chars, k=rng.randrange(9))) for _ in range(2000)
    ]
    texts += [
        "".join(map(chr, range(start, start + 512))) for start in range(0, 0x3400, 512)
    ]
    ids = build_tokenizer(model_proto, tmp_path).encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )


def test_unigram_model_finds_highest_scoring_segmentation(
    model_bytes, library, tmp_path
):
    scores = {
        library.id_to_piece(id_): library.get_score(id_) for id_ in range(259, 32_000)
    }

    @cache
    def find_best_score(suffix: str) -> float:
        prefixes = (
            suffix[:n] for n in range(1, len(suffix) + 1) if suffix[:n] in scores
        )
        return max(
            (
                scores[prefix] + find_best_score(suffix[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    texts = [
        "the shortest path through internationalisation",
        "Überraschungsei's  price",
    ]
    encoded = (
        build_tokenizer(model_bytes + AS_UNIGRAM, tmp_path)
        .encode(pa.array(texts))
        .to_pylist()
    )
    assert library.decode(encoded) == texts
    for ids, text in zip(encoded, texts, strict=True):
        assert sum(map(library.get_score, ids)) == find_best_score(
            f" {text}".replace(" ", "▁")
        )


def test_rejects_unsupported_model_type(model_bytes, tmp_path):
    with pytest.raises(ValueError, match="word or character model"):
        build_tokenizer(model_bytes + AS_WORD_MODEL, tmp_path)


def test_sample_encodings_match_sentencepiece(spark, sample_dir, library):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    expected = [
        (doc.doc_id, ids := library.encode(doc.text), len(ids), True) for doc in docs
    ]
    assert_same_rows(queries.piece_encodings(spark, sample_dir), expected)


def test_edge_case_and_very_long_texts_round_trip(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s></s><unk><0x41>",
        "a" * 100_000,
        "long text " * 150_000,
        "one",
    ]
    docs = corpus.with_clashing_columns(documents(spark, texts), ["ids", "n_tokens"])
    decoded = pieces.decode(
        pieces.encode(docs, tokenizer).drop("text"), tokenizer
    ).drop("ids")
    corpus.assert_input_columns_preserved(decoded)
    expected = [(i, text or "", True) for i, text in enumerate(texts)]
    assert_same_rows(decoded.select("doc_id", "text", "round_trip"), expected)


def test_decodes_null_special_and_out_of_range_ids(spark, tokenizer):
    cases = [(None, ""), ([], ""), ([1, 272, 272, 2], "the the"), ([258], "�")]
    cases.append(([0, None, -1, 32_000], pieces.UNKNOWN_SURFACE * 4))
    decoded = pieces.decode(
        make_df(spark, "ids array<int>, expected string", cases), tokenizer
    )
    assert all(row.text == row.expected for row in decoded.collect())


def test_handles_empty_input(spark, tokenizer):
    assert (
        pieces.decode(
            pieces.encode(documents(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )
