"""A Parquet table with atomic, idempotent upserts by key.

An upsert writes only the changed rows to a new directory, then creates an empty commit marker with
the same name. Readers only see committed directories, so an interrupted write leaves the table
unchanged. Deltas are periodically compacted into one directory. The full snapshot is rewritten only
once they reach a significant fraction of its size, so the cost of a batch scales with the batch size.
All files are sorted to enable data skipping on key lookups. Concurrent writers are not supported.

A writer deletes its own commits several batches after they are superseded. Data that previous runs
wrote before the last two snapshots is left to the storage retention policy.
"""

import uuid
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from leashline.sources import storage
from leashline.sources.formats import create_local_table

# Commit kinds are in alphabetical order, so each sorts after the same-version commits it supersedes.
_CHANGES = "changes"
_FOLDED = "folded"
_SNAPSHOT = "snapshot"

# Ratio of total delta size to snapshot size at which rewriting the snapshot becomes worthwhile.
_REWRITE_THRESHOLD = 0.25


class _Commit(NamedTuple):
    version: int
    kind: str
    name: str


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table. Streaming jobs pass the batch ID as `version`, making a retried batch a no-op.

    `sort_by` is the column used for lookups, if different from the key.
    """

    spark: SparkSession
    path: str
    key: str
    schema: str
    compact_after: int = 16
    sort_by: str | None = None
    _written: set[_Commit] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        return bool(self._commits())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given version, which must be recent."""
        snapshot, deltas = self._live_commits(before)
        base_df = self._rows(snapshot)
        if not deltas:
            return base_df
        changed_keys_df = reduce(DataFrame.union, map(self._rows, deltas)).select(
            self.key
        )
        return (
            base_df.join(changed_keys_df, self.key, "left_anti")
            .select(*base_df.columns)
            .union(self._latest(deltas))
        )

    def read_with_repeats(self) -> DataFrame:
        """Read all rows without a shuffle, including superseded ones. Use when those are exact duplicates."""
        snapshot, deltas = self._live_commits()
        return reduce(DataFrame.union, map(self._rows, (snapshot, *deltas)))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the entire table with `df`."""
        self._remove_superseded(self._commit(df, _SNAPSHOT, version).version)

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert `df`, replacing all existing rows with matching keys, and return the committed rows."""
        commit = self._commit(df, _CHANGES, version)
        snapshot, deltas = self._live_commits()
        if len(deltas) >= self.compact_after:
            if sum(map(self._size, deltas)) < _REWRITE_THRESHOLD * self._size(snapshot):
                self._commit(self._latest(deltas), _FOLDED, deltas[-1].version)
            else:
                self._commit(self.read(), _SNAPSHOT, deltas[-1].version)
            self._remove_superseded(commit.version)
        return self._rows(commit)

    def _commit(self, df: DataFrame, kind: str, version: int | None) -> _Commit:
        commits = self._commits()
        if version is None:
            version = commits[-1].version + 1 if commits else 0
        for commit in commits:
            if (commit.version, commit.kind) == (version, kind):
                # A stateful query commits its state only if the retried batch is fully consumed.
                df.write.format("noop").mode("append").save()
                return commit
        commit = _Commit(version, kind, f"{version:010}-{kind}-{uuid.uuid4().hex}")
        df = df.to(StructType.fromDDL(self.schema))
        sort_column = self.sort_by or self.key
        sorted_df = (
            df.sortWithinPartitions(sort_column)
            if kind == _CHANGES
            else df.orderBy(sort_column)
        )
        sorted_df.write.parquet(f"{self.path}/{commit.name}")
        storage.write_text(self.spark, f"{self.path}/_commits/{commit.name}")
        self._written.add(commit)
        return commit

    def _remove_superseded(self, version: int) -> None:
        """Delete this writer's superseded commits, except those needed by reads up to `compact_after` versions old."""
        cutoff_version = version + 1 - self.compact_after
        old_commits = {
            commit for commit in self._written if commit.version < cutoff_version
        }
        snapshot, deltas = (
            self._live_commits(cutoff_version) if old_commits else (None, [])
        )
        for commit in sorted(old_commits - {snapshot, *deltas}):
            for path in (
                f"{self.path}/_commits/{commit.name}",
                f"{self.path}/{commit.name}",
            ):
                fs, hadoop_path = storage.resolve_path(self.spark, path)
                fs.delete(hadoop_path, True)
            self._written.remove(commit)

    def _commits(self) -> list[_Commit]:
        names = storage.list_names(self.spark, f"{self.path}/_commits")
        return [
            _Commit(int(name.split("-")[0]), name.split("-")[1], name) for name in names
        ]

    def _live_commits(
        self, before: int | None = None
    ) -> tuple[_Commit | None, list[_Commit]]:
        snapshot, deltas = None, []
        for commit in self._commits():
            if before is not None and commit.version >= before:
                break
            if commit.kind == _SNAPSHOT:
                snapshot, deltas = commit, []
            else:
                deltas = [commit] if commit.kind == _FOLDED else [*deltas, commit]
        return snapshot, deltas

    def _latest(self, deltas: list[_Commit]) -> DataFrame:
        """Return each key's rows from the latest commit that contains the key."""
        if len(deltas) == 1:
            return self._rows(deltas[0])
        versioned_dfs = (
            self._rows(commit).withColumn("_version", lit(commit.version))
            for commit in deltas
        )
        version_rank = rank().over(
            Window.partitionBy(self.key).orderBy(desc("_version"))
        )
        return (
            reduce(DataFrame.union, versioned_dfs)
            .withColumn("_age", version_rank)
            .where("_age = 1")
            .drop("_version", "_age")
        )

    def _rows(self, commit: _Commit | None) -> DataFrame:
        if commit is None:
            return create_local_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{commit.name}")

    def _size(self, commit: _Commit | None) -> int:
        return (
            storage.get_size_bytes(self.spark, f"{self.path}/{commit.name}")
            if commit
            else 0
        )
