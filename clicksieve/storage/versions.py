"""Parquet tables versioned by sequential commits, for exactly-once merges."""

from __future__ import annotations

import re
from collections.abc import Callable, Container, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicksieve.storage import files
from clicksieve.storage.publish import ATTEMPTS_DIR


class VersionedTables:
    """A directory of commits, each containing the tables written by one change.

    Commits are published with a single rename, so an interrupted change leaves existing tables
    intact. Commit names include the change id, which makes retries idempotent. Concurrent
    writers to the same directory are not supported.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._own: dict[str, files.ManagedFolder] = {}

    def changes(self) -> list[str]:
        """Return the ids of applied changes that have not been retired, oldest first."""
        return [commit.partition("-")[2] for commit in self._commits()]

    def apply(self, change_id: str, write: Callable[[str], None]) -> bool:
        """Call ``write`` with a staging directory and commit the tables it writes there.

        Returns False, without calling ``write``, if the change has already been applied.
        """
        if not re.fullmatch(r"[\w.-]+", change_id, re.ASCII):
            raise ValueError(
                f"a change id holds letters, digits and ._- only, got {change_id!r}"
            )
        prior_commits = self._commits()
        if change_id in self.changes():
            return False
        commit = f"{int(prior_commits[-1][:10]) + 1 if prior_commits else 0:010d}-{change_id}"
        with files.ManagedFolder(self.spark, f"{self.root}/{ATTEMPTS_DIR}") as attempt:
            staging = files.ManagedFolder(self.spark, attempt.path)
            write(staging.path)
            if self._commits() != prior_commits:
                raise RuntimeError(
                    f"another writer changed {self.root} during {change_id}"
                )
            staging.move_to(f"{self.root}/{commit}")
        self._own[commit] = staging
        return True

    def retire(self, replaced: Sequence[str], partitioned: Sequence[str]) -> None:
        """Delete tables and partitions written by this instance that later commits superseded.

        The snapshot as of the second-to-last commit is retained for in-flight readers.
        Commits from other writers are untouched. Commits left empty are also deleted,
        so this is only safe for writers that never replay anything but their last change.
        """
        if not (replaced or partitioned):
            return
        commits = self._commits()[:-1]
        parts_by_commit = {
            commit: self._parts_of(commit, partitioned) for commit in commits
        }
        latest_commit = {
            part: commit for commit in commits for part in parts_by_commit[commit]
        }
        tables = {*replaced, *partitioned}
        for commit in self._own.keys() & commits:
            stale = [
                p
                for p in parts_by_commit[commit]
                if latest_commit[p] != commit and p.split("/")[0] in tables
            ]
            if stale == parts_by_commit[commit]:
                self._own.pop(commit).remove()
            else:
                for part in stale:
                    self._own[commit].remove(part)

    def newest(self, table: str, schema: str | StructType) -> DataFrame:
        """Read the latest version of a table that every commit overwrites."""
        return self._read(
            [f"{commit}/{table}" for commit in self._commits()[-1:]], schema
        )

    def appended(self, table: str, schema: str | StructType) -> DataFrame:
        """Read an append-only table across all commits."""
        return self._read([f"{commit}/{table}" for commit in self._commits()], schema)

    def newest_partitions(
        self,
        table: str,
        schema: str | StructType,
        partition_filter: Container[str] | None = None,
    ) -> DataFrame:
        """Read the latest version of each partition; commits overwrite only those they write.

        ``partition_filter`` selects the partition directories. They are read directly, so their
        files must contain all columns in ``schema``.
        """
        return self._read(
            list(dict(self._partitions(table, partition_filter)).values()), schema
        )

    def appended_partitions(
        self,
        table: str,
        schema: str | StructType,
        partition_filter: Container[str] | None = None,
    ) -> DataFrame:
        """Like :meth:`newest_partitions`, but read an append-only table across all commits."""
        return self._read(
            [path for _, path in self._partitions(table, partition_filter)], schema
        )

    def _partitions(
        self, table: str, partition_filter: Container[str] | None
    ) -> list[tuple[str, str]]:
        return [
            (partition, f"{commit}/{table}/{partition}")
            for commit in self._commits()
            for partition in files.list_names(
                self.spark, f"{self.root}/{commit}/{table}"
            )
            if partition_filter is None or partition in partition_filter
        ]

    def _parts_of(self, commit: str, partitioned: Container[str]) -> list[str]:
        """List a commit's tables, expanding ``partitioned`` tables into their partition paths."""
        commit_dir, parts = f"{self.root}/{commit}", []
        for table in files.list_names(self.spark, commit_dir):
            if table in partitioned:
                partitions = files.list_names(self.spark, f"{commit_dir}/{table}")
                parts += [f"{table}/{partition}" for partition in partitions]
            else:
                parts.append(table)
        return parts

    def _commits(self) -> list[str]:
        names = files.list_names(self.spark, self.root)
        return [name for name in names if re.match(r"\d{10}-", name)]

    def _read(self, paths: Sequence[str], schema: str | StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", "true")
        df = reader.parquet(*(f"{self.root}/{path}" for path in paths))
        return df if paths else df.limit(0)
