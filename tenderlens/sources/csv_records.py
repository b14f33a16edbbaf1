"""Parallel reader for CSV files with multi-line records.

Quoted fields may contain line breaks. Spark's multi-line CSV mode handles that by reading each
file in one task, which is a bottleneck when an export is one huge file. This module instead reads
the files as text using regular input splits, in two passes:

1. Summarise each split for both possible start states (outside or inside quotes). Chaining the
   summaries gives each split's actual start state and first line number.
2. Assemble the records within each split. Only records that span splits are shuffled.
"""

import posixpath
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tenderlens import folders
from tenderlens.scratch import checkpoint
from tenderlens.session import ship_modules_with_tasks
from tenderlens.sources import csv_lines
from tenderlens.sources.csv_lines import join_lines, find_record_ends

ship_modules_with_tasks(__name__, csv_lines.__name__)

_SUMMARY_SCHEMA = pa.schema(
    {
        "split": pa.int64(),
        "path": pa.string(),
        "offset": pa.int64(),
        "lines": pa.int64(),
        "open_lines": pa.list_(pa.int64()),
        "first_line": pa.binary(),
    }
)
_FRAGMENT_SCHEMA = (
    "record_id long, file_name string, line_no long, text binary, is_whole boolean"
)


class _Split(NamedTuple):
    """Context needed to parse a split independently. A record's ID is its first line number."""

    file_name: str
    first_line_no: int
    lines: int
    continued: int | None  # ID of the record continued from the previous split
    left_open: int | None  # ID of the record that is incomplete at the end of the split
    never_closed: int | None = (
        None  # ID of the record that is unterminated at the end of the file
    )

    def shared_records(self) -> list[int]:
        return list({self.continued, self.left_open} - {None, self.never_closed})


@dataclass(frozen=True)
class CsvFiles:
    """All CSV ``records``, plus a ``leading`` subset that includes each file's first record."""

    records: DataFrame
    leading: DataFrame
    line_count: int


def read_records(spark: SparkSession, path: str, in_parts: bool = False) -> DataFrame:
    """Return only the records from :func:`read_files`."""
    return read_files(spark, path, in_parts).records


def read_files(spark: SparkSession, path: str, in_parts: bool = False) -> CsvFiles:
    """Read the UTF-8 files at or under ``path`` as record_id, file_name and record_text.

    ``file_name`` is relative to ``path``. ``record_id`` is the record's first line number with the
    files concatenated in name order, so it orders the entire export. After an unterminated quote,
    each remaining line of the file is treated as a separate record. Reading the records fails if
    a split's line count has changed since the first pass.

    With ``in_parts``, each folder under ``path`` represents one CSV file that was split on line
    boundaries for transfer. Its parts are ordered by name, and only the first has the header.
    """
    lines_df = _lines(spark, path)
    summaries_df = checkpoint(
        lines_df.mapInArrow(_summarise, from_arrow_schema(_SUMMARY_SCHEMA))
    )
    has_header = F.col("first_line").isNotNull()
    # Safe to collect: a few numbers per split is less than Spark already holds to plan the scan.
    split_stats = (
        summaries_df.withColumn("has_header", has_header).drop("first_line").collect()
    )
    splits = _link_splits(
        split_stats, partial(_file_name, folders.absolute_path(spark, path), in_parts)
    )

    broadcast_splits = spark.sparkContext.broadcast(
        {key: tuple(split) for key, split in splits.items()}
    )
    assemble = partial(_assemble, splits=broadcast_splits)

    def build_fragments(df: DataFrame) -> DataFrame:
        return df.select("split", "line").mapInArrow(assemble, _FRAGMENT_SCHEMA)

    records_df = _fragments_to_records(build_fragments(lines_df).where("is_whole"))
    if spanning_stats := [
        row for row in split_stats if splits[row.split].shared_records()
    ]:
        # Filter on path so that Spark prunes all other files from the scan.
        split_filter = F.col("path").isin({row.path for row in spanning_stats})
        split_filter &= F.col("split").isin([row.split for row in spanning_stats])
        sorted_texts = F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"]
        reassembled_df = (
            build_fragments(lines_df.where(split_filter))
            .where("NOT is_whole")
            .groupBy("record_id", "file_name")
            .agg(F.array_join(sorted_texts.cast("array<string>"), "\n").alias("text"))
        )
        records_df = records_df.union(_fragments_to_records(reassembled_df))
    leading_df = _get_header_candidates(records_df, summaries_df, split_stats, splits)
    return CsvFiles(records_df, leading_df, sum(row.lines for row in split_stats))


def read_leading_records(
    spark: SparkSession, path: str, count: int, in_parts: bool = False
) -> DataFrame:
    """Return the first ``count`` data records of :func:`read_files`, plus their files' headers.

    Only the start of the first files is read, so this is fast regardless of export size.
    """
    get_file_name = partial(_file_name, folders.absolute_path(spark, path), in_parts)
    urls = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    records = []
    for file_name, part_urls in groupby(
        sorted(urls, key=lambda url: (get_file_name(url), url)), get_file_name
    ):
        if count <= 0:
            break
        texts = _read_first_records(spark, list(part_urls), count + 1)
        records += [{"file_name": file_name, "text": text} for text in texts]
        count -= len(texts[1:])
    table = pa.Table.from_pylist(
        records, pa.schema({"file_name": pa.string(), "text": pa.binary()})
    )
    table_with_ids = table.append_column(
        "record_id", pa.array(np.arange(len(records)) + 1)
    )
    return _fragments_to_records(spark.createDataFrame(table_with_ids))


def _read_first_records(
    spark: SparkSession, part_urls: Sequence[str], count: int
) -> list[bytes]:
    """Read a file's first records, doubling the line limit as needed for multi-line records."""
    line_limit = 2 * count
    while True:
        lines = []
        for url in part_urls:
            if len(lines) < line_limit:
                part_df = spark.read.text(
                    folders.escape_glob(unquote(url)), lineSep="\n"
                )
                rows = part_df.select(F.col("value").cast("binary")).take(
                    line_limit - len(lines)
                )
                lines += [bytes(line) for (line,) in rows]
        line_array = pa.array(lines, pa.binary())
        ends, _ = find_record_ends(line_array)
        if len(ends) >= count or len(lines) < line_limit:
            return (
                join_lines(line_array, ends).to_pylist() + lines[ends.max(initial=0) :]
            )[:count]
        line_limit *= 2


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its file ``path``, split ``offset`` and their hash as ``split``."""
    # Every scan must produce the same splits. Spark sizes splits from the session config and the
    # cores currently available, so read the files in a separate session with pinned settings.
    pinned_session = spark.newSession()
    pinned_session.conf.set(
        "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    for name, value in spark.conf.getAll.items() - pinned_session.conf.getAll.items():
        pinned_session.conf.set(name, value)
    lines_df = pinned_session.read.text(
        path, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS offset",
        "binary(value) AS line",
    )
    # Rebind to the caller's session: a union uses the session of its left side, and the optimiser
    # removes the empty side.
    return spark.createDataFrame([], lines_df.schema).limit(0).union(lines_df)


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group lines into (split key, batches) pairs, preserving line order."""

    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys = batch["split"].to_numpy()
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(batch)]
        return (batch.slice(start, stop - start) for start, stop in pairwise(bounds))

    chunks = (
        chunk for batch in batches if len(batch) for chunk in slice_by_split(batch)
    )
    return groupby(chunks, lambda chunk: chunk["split"][0].as_py())


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each split's lines and, per start state, the lines after its last complete record.

    The summary also includes a file's first line if that line is a complete record.
    """
    for _, chunks in _group_by_split(batches):
        summary, open_lines = None, [0, 0]
        for chunk in chunks:
            ends_by_state = find_record_ends(chunk["line"])
            if summary is None:
                summary = chunk.slice(0, 1).to_pylist()[0] | {
                    "lines": 0,
                    "open_lines": open_lines,
                }
                is_header = summary["offset"] == 0 and 1 in ends_by_state[0]
                summary["first_line"] = summary["line"] if is_header else None
            for starts_in_quotes, pending_count in enumerate(open_lines):
                ends = ends_by_state[
                    pending_count > 0 if summary["lines"] else starts_in_quotes
                ]
                open_lines[starts_in_quotes] = len(chunk) + (
                    -int(ends[-1]) if len(ends) else pending_count
                )
            summary["lines"] += len(chunk)
        yield pa.RecordBatch.from_pylist([summary], _SUMMARY_SCHEMA)


def _link_splits(
    split_stats: Sequence[Row], get_file_name: Callable[[str], str]
) -> dict[int, _Split]:
    """Build each split's context by propagating line numbers and quote state in file order."""
    sorted_stats = sorted(
        (get_file_name(row.path), row.path, row.offset, row) for row in split_stats
    )
    splits, line_no = {}, 1
    for file_name, entries in groupby(sorted_stats, itemgetter(0)):
        file_splits, open_record_id = {}, None
        for *_, row in entries:
            continued_id = open_record_id
            open_lines = row.open_lines[open_record_id is not None]
            if continued_id is None or open_lines < row.lines:
                open_record_id = (
                    line_no + row.lines - open_lines if open_lines else None
                )
            file_splits[row.split] = _Split(
                file_name, line_no, row.lines, continued_id, open_record_id
            )
            line_no += row.lines
        splits |= {
            key: split._replace(never_closed=open_record_id)
            for key, split in file_splits.items()
        }
    return splits


def _assemble(
    batches: Iterator[pa.RecordBatch], splits: Broadcast
) -> Iterator[pa.RecordBatch]:
    for key, chunks in _group_by_split(batches):
        if key not in splits.value:
            raise RuntimeError("The export changed while it was being read.")
        yield from _pieces(
            _Split(*splits.value[key]), (chunk["line"] for chunk in chunks)
        )


def _pieces(split: _Split, chunks: Iterable[pa.Array]) -> Iterator[pa.RecordBatch]:
    """Yield a split's complete records and its fragments of records that span splits."""

    def build_batch(lines: pa.Array, ends: np.ndarray, line_no: int) -> pa.RecordBatch:
        line_nos = line_no + np.append(0, ends)[:-1]
        record_ids = line_nos.copy()
        if line_no == split.first_line_no and split.continued in split.shared_records():
            record_ids[:1] = split.continued
        columns = {
            "record_id": record_ids,
            "file_name": pa.repeat(split.file_name, len(record_ids)),
            "line_no": line_nos,
            "text": join_lines(lines, ends),
            "is_whole": ~np.isin(record_ids, split.shared_records()),
        }
        return pa.record_batch(columns)

    line_no, in_quotes, pending_lines = (
        split.first_line_no,
        split.continued is not None,
        None,
    )
    for chunk in chunks:
        lines = pa.concat_arrays([pending_lines, chunk]) if pending_lines else chunk
        ends = find_record_ends(chunk)[in_quotes] + (len(lines) - len(chunk))
        yield build_batch(lines, ends, line_no)
        pending_lines = lines[ends.max(initial=0) :]
        line_no, in_quotes = (
            line_no + len(lines) - len(pending_lines),
            len(pending_lines) > 0,
        )
    if (
        line_count := line_no + len(pending_lines) - split.first_line_no
    ) != split.lines:
        raise RuntimeError(
            f"{split.file_name}: a split has {line_count} lines, and had {split.lines}."
        )
    if pending_lines:
        ends = np.arange(1, len(pending_lines) + 1)
        yield build_batch(
            pending_lines,
            ends if split.left_open == split.never_closed else ends[-1:],
            line_no,
        )


def _fragments_to_records(fragments_df: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    trimmed_text = F.when(text.endswith("\r"), F.rtrim(text, F.lit("\r"))).otherwise(
        text
    )
    return fragments_df.select(
        "record_id", "file_name", trimmed_text.alias("record_text")
    )


def _get_header_candidates(
    records_df: DataFrame,
    summaries_df: DataFrame,
    split_stats: Sequence[Row],
    splits: Mapping[int, _Split],
) -> DataFrame:
    """Return each file's first line, or all records if any file has a multi-line header."""
    first_split_keys = {split.file_name: key for key, split in reversed(splits.items())}
    if not {row.split for row in split_stats if row.has_header} >= set(
        first_split_keys.values()
    ):
        return records_df
    columns = {
        "split": pa.array(first_split_keys.values(), pa.int64()),
        "file_name": pa.array(first_split_keys.keys(), pa.string()),
        "record_id": pa.array(
            [splits[key].first_line_no for key in first_split_keys.values()], pa.int64()
        ),
    }
    first_splits_df = records_df.sparkSession.createDataFrame(pa.table(columns))
    return _fragments_to_records(
        summaries_df.join(first_splits_df, "split").withColumnRenamed(
            "first_line", "text"
        )
    )


def _file_name(root: str, in_parts: bool, url: str) -> str:
    """Return a file's path relative to ``root``, or its base name if ``root`` is the file."""
    path = unquote(urlsplit(url).path)
    name = (
        posixpath.basename(path)
        if path == root
        else path.removeprefix(f"{root.rstrip('/')}/")
    )
    return (in_parts and posixpath.dirname(name)) or name
