"""A merge-on-read table with one row per key and atomic upserts, stored as plain Parquet.

    changes/7/_part=3/      the rows of partition 3 upserted by commit 7
    snapshots/7/_part=3/    all of partition 3 as of commit 7

A commit is visible only once its marker file exists, so an interrupted write never exposes partial
data. An upsert writes only its own rows; readers merge each partition's latest snapshot with its
subsequent changes. A partition is compacted into a new snapshot when its changes reach a size or
count threshold. Key lookups read only the matching partitions. The cost of a change therefore
scales with the partitions it touches.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tenderlens import folders
from tenderlens.operators.joins import broadcast_if_small, null_safe_join
from tenderlens.operators.ranking import first_per_group
from tenderlens.sources.parquet import cluster_by_partition

DEFAULT_PARTITIONS = 8

# Integer keys are hashed in ranges of this size, so updates to adjacent keys touch few partitions.
KEYS_PER_RANGE = 2**12

_CHANGES, _SNAPSHOTS = "changes", "snapshots"
_MARKER = "_COMMITTED"
_HORIZON = "_EXPIRED_BEFORE-"
_LAYOUT = "_layout.json"
_PARTITION_COLUMN = "_part"

# Commit folders written by this run. These are the only ones it may delete.
_owned_folders: set[str] = set()


class _CommitPartition(NamedTuple):
    """A partition folder within a commit folder."""

    kind: str
    commit: int
    part: int


@dataclass(frozen=True)
class KeyedTable:
    """An upsertable table that supports a single writer and concurrent readers.

    The number of ``partitions`` is fixed by the first commit. Rows within a partition are sorted
    by ``cluster_by``, so filters on those columns can skip most of a file.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    partitions: int = 1
    cluster_by: Sequence[str] = ()
    max_pending_commits: int = 32

    def last_commit(self) -> int | None:
        return max((commit for _, commit in self._commits()), default=None)

    def upsert(self, df: DataFrame, commit: int | None = None) -> int:
        """Upsert ``df`` as the given commit (default: the next). Keys in ``df`` must be unique."""
        last_commit = self.last_commit()
        if commit is None:
            commit = 0 if last_commit is None else last_commit + 1
        if last_commit is None:
            layout = {"schema": df.schema.jsonValue(), "partitions": self.partitions}
            folders.write_text(
                self.spark, f"{self.folder}/{_LAYOUT}", json.dumps(layout)
            )
            self._write(df, _SNAPSHOTS, commit)
        elif commit <= last_commit:
            raise ValueError(
                f"{self.folder} is already at commit {last_commit}; cannot add {commit}."
            )
        else:
            self._write(df, _CHANGES, commit)
            if parts_to_compact := self._due_for_a_snapshot(commit):
                self._write(self._overlay(parts_to_compact), _SNAPSHOTS, commit)
        return commit

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of the given commit (default: the latest)."""
        return self._overlay(self._live(as_of))

    def look_up(self, lookup_df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return the rows matching the keys in ``lookup_df``, scanning only their partitions."""
        keys_df = broadcast_if_small(lookup_df.select(*self.keys))
        partition_ids = {
            partition_id
            for (partition_id,) in keys_df.select(self._partition())
            .distinct()
            .collect()
        }
        commit_parts = [p for p in self._live(as_of) if p.part in partition_ids]
        versions_df = null_safe_join(
            self._scan(commit_parts), keys_df, self.keys, "semi"
        )
        return self._newest(versions_df, commit_parts)

    def changes(self, after: int, through: int) -> DataFrame:
        """Return the latest row for each key changed in the commit range ``(after, through]``."""
        self._require_unexpired(after)
        commit_parts = [
            p
            for p in self._pieces()
            if p.kind == _CHANGES and after < p.commit <= through
        ]
        return self._newest(self._scan(commit_parts), commit_parts)

    def superseded(self, retain_from: int | None = None) -> list[str]:
        """List the folders that are not needed to read commit ``retain_from`` or later."""
        cutoff = self.last_commit() if retain_from is None else retain_from
        commit_parts = [p for p in self._pieces() if p.commit <= cutoff]
        live_parts = _drop_superseded(commit_parts)
        live_commits = {p[:2] for p in live_parts}
        stale_commits = [
            (kind, n)
            for kind, n in self._commits()
            if n < cutoff and (kind, n) not in live_commits
        ]
        stale_parts = [
            p
            for p in commit_parts
            if p not in live_parts and p[:2] not in stale_commits
        ]
        return [self._path(*folder) for folder in (*stale_commits, *stale_parts)]

    def expire(self, retain_from: int) -> None:
        """Delete the :meth:`superseded` folders this run wrote, making older commits unreadable.

        Folders written by earlier runs are left to a retention job.
        """
        paths = self.superseded(retain_from)
        owned_paths = [
            path
            for path in paths
            if path.partition(f"/{_PARTITION_COLUMN}=")[0] in _owned_folders
        ]
        if owned_paths:
            last_commit_path = self._path(_CHANGES, self.last_commit())
            folders.touch(self.spark, f"{last_commit_path}/{_HORIZON}{retain_from}")
        for path in owned_paths:
            folders.remove(self.spark, path)
            _owned_folders.discard(path)

    def _overlay(self, commit_parts: Collection[_CommitPartition]) -> DataFrame:
        """Merge changes into the snapshots. Snapshots are not shuffled if the changes are small."""
        snapshot_df = self._scan(p for p in commit_parts if p.kind == _SNAPSHOTS).drop(
            "_commit"
        )
        if not (change_parts := [p for p in commit_parts if p.kind == _CHANGES]):
            return snapshot_df
        changes_df = self._newest(self._scan(change_parts), change_parts)
        changed_keys_df = broadcast_if_small(changes_df.select(*self.keys))
        return null_safe_join(
            snapshot_df, changed_keys_df, self.keys, "left_anti"
        ).unionByName(changes_df)

    def _scan(self, commit_parts: Iterable[_CommitPartition]) -> DataFrame:
        """Read the given commit partitions and add a ``_commit`` column."""
        schema, _ = self._layout()
        df = self.spark.read.schema(schema).parquet(
            *(self._path(*p) for p in commit_parts)
        )
        commit = F.element_at(F.split("_metadata.file_path", "/"), -3).cast("bigint")
        return df.withColumn("_commit", commit)

    def _newest(
        self, df: DataFrame, commit_parts: Collection[_CommitPartition]
    ) -> DataFrame:
        if len({p.part for p in commit_parts}) < len(commit_parts):
            df = first_per_group(df, self.keys, [F.desc("_commit")])
        return df.drop("_commit")

    def _live(self, as_of: int | None) -> set[_CommitPartition]:
        """Return each partition's latest snapshot and subsequent changes, up to ``as_of``."""
        if as_of is not None:
            self._require_unexpired(as_of)
        if not any(as_of is None or commit <= as_of for _, commit in self._commits()):
            raise FileNotFoundError(f"Nothing has been committed to {self.folder}.")
        commit_parts = [p for p in self._pieces() if as_of is None or p.commit <= as_of]
        return _drop_superseded(commit_parts)

    def _due_for_a_snapshot(self, commit: int) -> list[_CommitPartition]:
        """Return the live snapshots and changes of the commit's partitions that need compaction."""
        live_parts = self._live(None)
        by_partition = defaultdict(list)
        for p in live_parts:
            if _CommitPartition(_CHANGES, commit, p.part) in live_parts:
                by_partition[p.part].append(p)

        def needs_compaction(commit_parts: list[_CommitPartition]) -> bool:
            sizes = {_CHANGES: [], _SNAPSHOTS: []}
            for p in commit_parts:
                sizes[p.kind].append(folders.size_in_bytes(self.spark, self._path(*p)))
            size_limit_reached = len(commit_parts) > 1 and sum(sizes[_CHANGES]) >= sum(
                sizes[_SNAPSHOTS]
            )
            return (
                size_limit_reached or len(sizes[_CHANGES]) >= self.max_pending_commits
            )

        return [
            p
            for commit_parts in by_partition.values()
            if needs_compaction(commit_parts)
            for p in commit_parts
        ]

    def _write(self, df: DataFrame, kind: str, commit: int) -> None:
        partitioned_df = cluster_by_partition(
            df.withColumn(_PARTITION_COLUMN, self._partition()), [_PARTITION_COLUMN]
        )
        path = self._path(kind, commit)
        partitioned_df.sortWithinPartitions(
            _PARTITION_COLUMN, *self.cluster_by
        ).write.parquet(path, "overwrite", _PARTITION_COLUMN)
        _owned_folders.add(path)
        folders.touch(self.spark, f"{path}/{_MARKER}")

    def _partition(self) -> Column:
        schema, num_partitions = self._layout()
        integer_columns = {
            field.name for field in schema if isinstance(field.dataType, IntegralType)
        }
        hash_inputs = (
            F.floor(F.col(k) / KEYS_PER_RANGE) if k in integer_columns else k
            for k in self.keys
        )
        return F.pmod(F.xxhash64(*hash_inputs), F.lit(num_partitions))

    def _layout(self) -> tuple[StructType, int]:
        layout = json.loads(folders.read_text(self.spark, f"{self.folder}/{_LAYOUT}"))
        return StructType.fromJson(layout["schema"]), layout["partitions"]

    def _require_unexpired(self, commit: int) -> None:
        if any(commit < int(cutoff) for *_, cutoff in self._entries(_HORIZON)):
            raise FileNotFoundError(f"Commit {commit} of {self.folder} has expired.")

    def _commits(self) -> list[tuple[str, int]]:
        return sorted(
            ((kind, n) for kind, n, _ in self._entries(_MARKER)), key=itemgetter(1)
        )

    def _pieces(self) -> list[_CommitPartition]:
        committed = set(self._commits())
        commit_parts = (
            _CommitPartition(kind, n, int(partition_id))
            for kind, n, partition_id in self._entries(f"{_PARTITION_COLUMN}=")
        )
        return [p for p in commit_parts if p[:2] in committed]

    def _entries(self, prefix: str) -> Iterator[tuple[str, int, str]]:
        """Yield (kind, commit, suffix) for each commit folder entry that starts with ``prefix``."""
        for path in folders.find(self.spark, self.folder, f"*/*/{prefix}*"):
            kind, commit, name = path.split("/")
            yield kind, int(commit), name.removeprefix(prefix)

    def _path(self, kind: str, commit: int, partition_id: int | None = None) -> str:
        return f"{self.folder}/{kind}/{commit}" + (
            "" if partition_id is None else f"/{_PARTITION_COLUMN}={partition_id}"
        )


def _drop_superseded(commit_parts: Sequence[_CommitPartition]) -> set[_CommitPartition]:
    snapshots = {p.part: p for p in sorted(commit_parts) if p.kind == _SNAPSHOTS}
    pending_changes = (
        p
        for p in commit_parts
        if p.part not in snapshots or p.commit > snapshots[p.part].commit
    )
    return {*snapshots.values(), *pending_changes}
