"""Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Each write goes to a new directory and is committed once its marker file exists. Files are never
overwritten or deleted, so concurrent readers are unaffected and failed attempts are ignored.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketloom.sources.folders import Folder

_SCHEMA_FILE = "_schema.json"
_MAX_OPEN_UPSERTS = 16


class _Commit(NamedTuple):
    """A table commit. A ``full`` commit supersedes all earlier ones; a ``part`` appends to them.

    Any other ``kind`` marks a compaction and is the number of the first commit it supersedes.
    """

    number: int
    kind: str
    token: str

    @classmethod
    def from_folder(cls, name: str) -> "_Commit":
        number, kind, token = name.removeprefix("commit=").split("-")
        return cls(int(number), kind, token)

    @property
    def folder(self) -> str:
        return f"commit={self.number:08d}-{self.kind}-{self.token}"

    @property
    def stands_from(self) -> int:
        return int({"full": 0, "part": self.number}.get(self.kind, self.kind))


class Table:
    """A Parquet table with atomic, optionally idempotent writes.

    A write with an idempotency ``token`` is applied at most once, so a restarted job or a
    replayed micro-batch can safely repeat its steps. Appends may run concurrently; replacements
    and upserts assume a single writer.

    ``merge`` deduplicates rows by key and must accept its own output. ``arrange`` sets the data
    layout before a write and adds the ``partition_by`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.path = path
        self._spark = spark
        self._folder = Folder(spark, path)
        self._merge = merge
        self._arrange = arrange
        self._partition_by = list(partition_by)

    def version(self) -> int:
        """Return the number of the latest completed commit, or 0 if there is none."""
        return next((commit.number for commit in self._completed()), 0)

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return self.version() > 0

    def has_applied(self, token: str) -> bool:
        """Return whether a write with this idempotency token has been committed."""
        return any(self._completed(f"*-{_hash_token(token)}"))

    def read(self, merged: bool = True) -> DataFrame:
        """Read a snapshot of the table; later commits don't affect the returned DataFrame.

        With ``merged=False``, the read avoids a shuffle but may return several rows per key.
        """
        active_commits = self._current()
        if not active_commits:
            raise FileNotFoundError(f"no table at {self.path}")
        rows = self._rows_of(active_commits)
        return (
            self._merge(rows)
            if merged and self._merge and len(active_commits) > 1
            else rows
        )

    def replace(self, rows: DataFrame, token: str | None = None) -> "Table":
        """Replace the table's contents with ``rows``."""
        return self._write(rows, "full", token)

    def append(self, rows: DataFrame, token: str | None = None) -> "Table":
        """Append ``rows`` to the table."""
        return self._write(rows, "part", token)

    def upsert(self, rows: DataFrame, token: str | None = None) -> "Table":
        """Upsert ``rows``, which must have unique keys, into the table.

        Usually only ``rows`` are written (merge-on-read). Recent commits are periodically
        compacted, starting from the oldest one that is no larger than all newer commits combined.
        """
        if self._merge is None:
            raise ValueError(f"the table at {self.path} has no rule for merging rows")
        active_commits = self._current()
        if len(active_commits) >= _MAX_OPEN_UPSERTS:
            sizes = [self._folder.bytes_in(commit.folder) for commit in active_commits]
            for index, size in enumerate(sizes):
                if size <= sum(sizes[index + 1 :]):
                    compacted = self._merge(
                        self._rows_of(active_commits[index:]).unionByName(rows)
                    )
                    return self._write(
                        compacted, str(active_commits[index].stands_from), token
                    )
        return self.append(rows, token)

    def _rows_of(self, commits: Sequence[_Commit]) -> DataFrame:
        reader = self._spark.read.schema(self._schema_of(commits[-1])).option(
            "basePath", self.path
        )
        return reader.parquet(
            *(f"{self.path}/{commit.folder}" for commit in commits)
        ).drop("commit")

    def _schema_of(self, commit: _Commit) -> StructType:
        return StructType.fromJson(
            json.loads(self._folder.read_text(f"{commit.folder}/{_SCHEMA_FILE}"))
        )

    def _write(self, rows: DataFrame, kind: str, token: str | None) -> "Table":
        if token is not None and self.has_applied(token):
            return self
        commit_number = next((attempt.number for attempt in self._attempts()), 0) + 1
        commit = _Commit(commit_number, kind, _hash_token(token or uuid.uuid4().hex))
        if self._arrange is not None:
            rows = self._arrange(rows)
        rows.write.partitionBy(self._partition_by).parquet(
            f"{self.path}/{commit.folder}"
        )
        self._folder.write_text(f"{commit.folder}/{_SCHEMA_FILE}", rows.schema.json())
        return self

    def _attempts(self, pattern: str = "*") -> Iterator[_Commit]:
        """Lazily iterate over commit attempts, including incomplete ones, newest first."""
        return map(_Commit.from_folder, self._folder.children(f"commit={pattern}"))

    def _completed(self, pattern: str = "*") -> Iterator[_Commit]:
        return filter(self._is_complete, self._attempts(pattern))

    def _is_complete(self, commit: _Commit) -> bool:
        return self._folder.has(f"{commit.folder}/{_SCHEMA_FILE}")

    def _current(self) -> list[_Commit]:
        active_commits, superseded_from = [], math.inf
        for commit in self._attempts():
            if commit.number < superseded_from and self._is_complete(commit):
                active_commits.append(commit)
                if commit.kind != "part":
                    superseded_from = commit.stands_from
                if superseded_from <= 1:
                    break
        return active_commits[::-1]


def _hash_token(token: str) -> str:
    """Hash a token to a string that is safe to use in a directory name."""
    return uuid.uuid5(uuid.NAMESPACE_OID, token).hex
