"""Tests for chat windowing using hand-computed cases and exact round trips on synthetic chats."""

import hashlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderlens.llm import chat_template
from tenderlens.llm.chat import (
    WindowBudget,
    format_segments,
    format_windows,
    digest_conversations,
)
from tenderlens.llm.chat_template import CONTROL_STRINGS, escape, parse, unescape
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_STRINGS = [
    *CONTROL_STRINGS,
    *map(escape, CONTROL_STRINGS),
    "\\",
    "<",
    "[",
    "|end|>",
    "/s>",
    "😀",
]


def windows_of(spark, rows, formatter=format_windows, **budget):
    """Format rows using a stub tokenizer that counts each dot as one token."""

    def count_dots(texts) -> np.ndarray:
        return np.array([text.count(".") for text in texts.to_pylist()])

    turns = with_clashing_columns(make_df(spark, SCHEMA, rows), ["segment", "number"])
    return formatter(turns.repartition(3), count_dots, WindowBudget(**budget))


def digests(rows) -> list[tuple]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return expected


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(ADVERSARIAL_STRINGS)).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(control in escape(text) for control in CONTROL_STRINGS)
    assert parse(chat_template.render(text, text) * 2) == [(text, text)] * 2


def test_windows_retain_system_turn_and_mask_repeated_history(spark):
    texts = ["S..", "u1...", "a1...", "u2...", "a2..", "u3" + "." * 20, "a3."]
    roles = {"S": "system", "u": "user", "a": "assistant"}
    rows = [(1, 10 * turn, roles[text[0]], text) for turn, text in enumerate(texts)]
    windows = windows_of(spark, rows, max_tokens=10, history_turns=2, history_tokens=4)
    actual = [
        (
            " ".join(text.strip(".") for _, text in parse(window.text)),
            [window.text[start:stop] for start, stop in window.loss_spans],
            (window.first_turn, window.n_repeated, window.n_tokens, window.over_budget),
        )
        for window in windows.orderBy("first_turn").collect()
    ]
    assert actual == [
        ("S u1 a1", ["a1..."], (0, 0, 8, False)),
        ("S a1 u2 a2", ["a2.."], (3, 2, 10, False)),
        ("S u3", [], (5, 1, 22, True)),
        ("S a3", ["a3."], (6, 1, 3, False)),
    ]


@pytest.mark.parametrize("segment_turns", [7, 1000])
def test_edge_case_conversations_round_trip_exactly(spark, at_scale, segment_turns):
    rng = Random(6)
    rows = [(0, -1, "system", "rules..")]
    for _ in range(400):
        text = "".join(
            rng.choices([*ADVERSARIAL_STRINGS, "."], k=4)
        ) + "." * rng.randrange(9)
        role = rng.choice(["user", "assistant", "assistant", "system", None, "<|end|>"])
        conv_id = rng.choice([0, None, rng.randrange(40)])
        turn = rng.choice([None, *range(60)])
        rows.append((conv_id, turn, role, rng.choice([text, text, *EDGE_CASE_TEXTS])))
    rows += rows[-20:] + [
        (50, 0, "system", "alone"),
        (51, 0, "assistant", "long. " * 300_000),
    ]
    segments = windows_of(
        spark, rows, format_segments, max_tokens=20, segment_turns=segment_turns
    )
    segments = segments.repartition(5).checkpoint()

    assert_same_rows(
        digest_conversations(segments).drop("formatted_chars", "n_windows"),
        digests(rows),
    )
    for window in segments.selectExpr("conv_id", "inline(windows)").collect():
        turns = parse(window.text)
        assert window.n_tokens == window.text.count(".") and window.n_repeated <= 3
        assert window.n_tokens <= 20 or (
            window.over_budget and len(turns) - window.n_repeated <= 2
        )
        assert window.conv_id != 0 or turns[0] == ("system", "rules..")


def test_segment_includes_history_from_previous_segment(spark):
    rows = [(1, turn**2, "user" if turn else "system", str(turn)) for turn in range(10)]
    windows = windows_of(spark, rows, segment_turns=4).orderBy("first_turn").collect()
    texts = ["".join(text for _, text in parse(window.text)) for window in windows]
    assert texts == ["0123", "0234567", "06789"]


def test_digest_formats_each_conversation_once(spark):
    rows = [(turn // 8, turn, "assistant", f"answer {turn}.") for turn in range(10)]
    actual = digest_conversations(
        windows_of(spark, rows, format_segments, segment_turns=4)
    )
    assert (
        actual._jdf.queryExecution().optimizedPlan().toString().count("to_windows(")
        == 2
    )
    assert_same_rows(actual.drop("formatted_chars", "n_windows"), digests(rows))


def test_handles_real_tokenizer_and_empty_input(spark, tokenizer):
    turns = make_df(
        spark, SCHEMA, [(1, turn, "assistant", "word " * 700) for turn in range(5)]
    )
    windows = format_windows(turns, tokenizer.count).collect()
    assert [window.n_tokens // 700 for window in windows] == [2, 2, 1]
    assert digest_conversations(windows_of(spark, [], format_segments)).isEmpty()
