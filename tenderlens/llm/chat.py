"""Format conversations into training windows that fit a token budget.

Windowing is sequential, since each window starts where the previous one ends, so a conversation
is processed in a single task. To bound the work per task, very long conversations are first split
into segments, each with a copy of the system turn and the immediately preceding turns as context.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tenderlens.llm import chat_template
from tenderlens.llm.batches import limit_batch_bytes, sanitise_text, slice_batches
from tenderlens.operators.joins import broadcast_if_small, null_safe_join, union_by_name
from tenderlens.operators.ordering import with_row_number

SYSTEM, ASSISTANT = "system", "assistant"

_WINDOW = pa.struct(
    {
        "first_turn": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
        "n_repeated": pa.int32(),
        "n_tokens": pa.int64(),
        "over_budget": pa.bool_(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "segment": pa.int64(), "windows": pa.list_(_WINDOW)}
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
_SEGMENTS_PER_STEP = 256


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's total tokens and on the turns and tokens used for history.

    A window boundary is forced every ``segment_turns`` turns.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError(
                "A segment must have more turns than the history that it is lent."
            )


def format_windows(
    turns: DataFrame,
    count_tokens: Callable[[pa.Array], np.ndarray],
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows of whole turns.

    Every turn is new in exactly one window; ``first_turn`` is the index of a window's first new
    turn in its conversation. New turns are preceded by ``n_repeated`` context turns: the system
    turn, if the conversation starts with one, and as much history as fits. ``loss_spans`` are the
    code point ranges of new assistant messages in ``text``, so each contributes to the loss once.
    Turns are never split: an oversized turn gets its own window, flagged ``over_budget``.
    ``n_tokens`` is the sum of ``count_tokens`` over the formatted turns.

    Rows are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty. ``conv_id`` is an integer, and rows
    where it is null form one conversation. Other columns are ignored, and empty input produces no
    windows.
    """
    return format_segments(turns, count_tokens, budget).select(
        "conv_id", F.inline("windows")
    )


def format_segments(
    turns: DataFrame,
    count_tokens: Callable[[pa.Array], np.ndarray],
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Like :func:`format_windows`, but return one ``windows`` array per zero-based ``segment``.

    ``is_whole`` is true if the conversation has only one segment.
    """
    turns = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").isNull().alias("is_unnumbered"),
        F.col("turn").cast("long"),
        sanitise_text("role").alias("role"),
        sanitise_text("text").alias("text"),
    )
    is_long = F.col("count") > budget.segment_turns
    long_ids = broadcast_if_small(
        turns.groupBy("conv_id").count().where(is_long).drop("count")
    )
    whole_df = null_safe_join(turns, long_ids, ["conv_id"], "anti")
    split_df = _split_into_segments(
        null_safe_join(turns, long_ids, ["conv_id"], "semi"), budget
    )

    def to_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SEGMENTS_PER_STEP):
                chunk = batch.slice(start, _SEGMENTS_PER_STEP).to_pylist()
                windowed = list(_add_windows(chunk, count_tokens, budget))
                yield pa.RecordBatch.from_pylist(windowed, _SEGMENT_SCHEMA)

    def format_turns(df: DataFrame, is_whole: bool) -> DataFrame:
        turn_struct = F.struct("is_unnumbered", "turn", "role", "text", "is_lent")
        return (
            df.groupBy("conv_id", "segment")
            .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
            .mapInArrow(to_windows, from_arrow_schema(_SEGMENT_SCHEMA))
            .withColumn("is_whole", F.lit(is_whole))
        )

    limit_batch_bytes(turns.sparkSession)
    whole_df = whole_df.withColumns({"segment": F.lit(0), "is_lent": F.lit(False)})
    # is_whole is a literal in each union branch, so filtering on it prunes the other branch.
    return format_turns(whole_df, is_whole=True).union(
        format_turns(split_df, is_whole=False)
    )


def digest_conversations(segments: DataFrame) -> DataFrame:
    """Checksum each conversation from :func:`format_segments` to verify formatting is lossless.

    ``n_turns`` and ``turns_sha256`` cover the new turns, each as role, newline, text and newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans.
    ``formatted_chars`` and ``n_windows`` are the total length and number of windows.

    Single-segment conversations are hashed without a shuffle. SHA-256 is sequential, so the
    segments of a split conversation are streamed through a single task, one batch at a time.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, _SEGMENTS_PER_STEP)):
            yield pa.RecordBatch.from_pylist(chunk, _DIGEST_SCHEMA)

    split_df = segments.where("NOT is_whole").repartition("conv_id")
    branches = [
        segments.where("is_whole"),
        split_df.sortWithinPartitions("conv_id", "segment"),
    ]
    return union_by_name(
        df.mapInArrow(digest_partition, from_arrow_schema(_DIGEST_SCHEMA))
        for df in branches
    )


def _split_into_segments(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Renumber turns from 0 and assign them to segments, flagging context copies as ``is_lent``."""
    # The partition ID salts the sort key to spread duplicate rows, whose order is irrelevant.
    salted = turns.withColumn("origin", F.spark_partition_id())
    numbered = with_row_number(salted, salted.columns, "number")
    conversations = numbered.groupBy("conv_id")
    conv_stats = conversations.agg(
        F.min("number").alias("first"), F.count("*").alias("n")
    )
    joined = null_safe_join(numbered, broadcast_if_small(conv_stats), ["conv_id"])

    turn = F.col("turn")
    base_segment = F.floor(turn / budget.segment_turns)
    is_system = (turn == 0) & (F.col("role") == SYSTEM)
    needed_until = F.when(is_system, F.col("n")).otherwise(turn + budget.history_turns)
    last_segment = F.floor(F.least(needed_until, F.col("n") - 1) / budget.segment_turns)
    return (
        joined.withColumns(
            {"turn": F.expr("number - first"), "is_unnumbered": F.lit(False)}
        )
        .select(
            *turns.columns,
            F.explode(F.sequence(base_segment, last_segment)).alias("segment"),
        )
        .withColumn("is_lent", F.col("segment") != base_segment)
    )


def _add_windows(
    segments: Sequence[dict],
    count_tokens: Callable[[pa.Array], np.ndarray],
    budget: WindowBudget,
) -> Iterator[dict]:
    all_turns = [turn for segment in segments for turn in segment["turns"]]
    for turn in all_turns:
        turn["formatted"] = chat_template.render(turn["role"], turn.pop("text"))
    formatted = pa.array([turn["formatted"] for turn in all_turns], pa.large_string())
    token_counts = np.concatenate(
        [count_tokens(chunk) for chunk in slice_batches([formatted])]
    )

    bounds = pairwise(np.cumsum([0, *(len(segment["turns"]) for segment in segments)]))
    for segment, (start, stop) in zip(segments, bounds):
        yield segment | {
            "windows": list(_build_windows(segment, token_counts[start:stop], budget))
        }


def _build_windows(
    segment: dict, token_counts: np.ndarray, budget: WindowBudget
) -> Iterator[dict]:
    turns = segment["turns"]
    n_context = sum(turn["is_lent"] for turn in turns)
    has_first_turn = segment["segment"] == 0 or turns[0]["turn"] == 0
    has_system = has_first_turn and turns[0]["role"] == SYSTEM
    for context_indices, new_indices in _window_spans(
        token_counts, n_context, has_system, budget
    ):
        n_tokens = int(token_counts[[*context_indices, *new_indices]].sum())
        yield {
            "first_turn": segment["segment"] * budget.segment_turns
            + new_indices.start
            - n_context,
            **_join_turns(
                [turns[i] for i in context_indices], [turns[i] for i in new_indices]
            ),
            "n_tokens": n_tokens,
            "over_budget": n_tokens > budget.max_tokens,
        }


def _window_spans(
    token_counts: np.ndarray, start: int, has_system: bool, budget: WindowBudget
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of each window's context turns and new turns, from turn ``start`` on."""
    offsets = np.concatenate([[0], np.cumsum(token_counts)])
    n_system = int(has_system)
    capacity = budget.max_tokens - offsets[n_system]
    while start < len(token_counts):
        # The system turn is new only in the first window, which also takes the next turn, if any.
        first_new = min(max(start, n_system), len(token_counts) - 1)
        history_budget = max(
            0, min(budget.history_tokens, capacity - token_counts[first_new])
        )
        min_history_start = int(
            np.searchsorted(offsets, offsets[first_new] - history_budget)
        )
        history_start = max(
            min_history_start, first_new - budget.history_turns, n_system
        )
        stop = max(
            first_new + 1,
            int(np.searchsorted(offsets, offsets[history_start] + capacity, "right"))
            - 1,
        )
        yield [*range(min(n_system, start)), *range(history_start, start)], range(
            start, stop
        )
        start = stop


def _join_turns(context_turns: Sequence[dict], new_turns: Sequence[dict]) -> dict:
    offset = sum(len(turn["formatted"]) for turn in context_turns)
    loss_spans = []
    for turn in new_turns:
        start = offset
        offset = offset + len(turn["formatted"])
        if turn["role"] == ASSISTANT:
            header = chat_template.header(ASSISTANT)
            end_marker = chat_template.END
            loss_spans.append(
                {"start": start + len(header), "stop": offset - len(end_marker)}
            )
    text = "".join(turn["formatted"] for turn in (*context_turns, *new_turns))
    return {"text": text, "loss_spans": loss_spans, "n_repeated": len(context_turns)}


def _digest_conversation(conv_id: int | None, segments: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in chain.from_iterable(segment["windows"] for segment in segments):
        counts["n_windows"] += 1
        counts["formatted_chars"] += len(window["text"])
        for role, text in chat_template.parse(window["text"])[window["n_repeated"] :]:
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in window["loss_spans"]:
            target = chat_template.unescape(
                window["text"][span["start"] : span["stop"]]
            )
            counts["loss_chars"] += len(target)
            loss_hash.update(target.encode())
    hashes = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **hashes}
