"""Atomic writes on plain file systems.

Each write goes to its own directory and becomes visible only once an empty marker file with the same name
exists in ``_commits``. An interrupted job therefore never exposes partial output, readers see a consistent
snapshot, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from sharechatter import files

APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"

_COMMIT_FOLDER_PATTERN = re.compile(
    r"(\d+)-(append|upsert|replace)-([0-9a-f]+)(?:-([\w-]+))?"
)


class WriteConflictError(RuntimeError):
    """Raised when another job has committed a conflicting change since this write began."""


class Commit(NamedTuple):
    """A single write. ``label`` is an idempotency key used to detect a repeated unit of work."""

    number: int
    kind: str
    token: str
    label: str | None

    @property
    def name(self) -> str:
        """The name of the commit's data directory and marker file."""
        return "-".join(
            filter(None, (f"{self.number:08d}", self.kind, self.token, self.label))
        )


class CommitLog:
    """The log of commits under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def finished(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        return self._named_in(f"{self.path}/_commits")

    def current(self) -> list[Commit]:
        """Return the completed commits from the latest ``REPLACE`` onwards."""
        commits = self.finished()
        start = max(
            (index for index, commit in enumerate(commits) if commit.kind == REPLACE),
            default=0,
        )
        return commits[start:]

    def begin(self, kind: str, label: str | None = None) -> Commit:
        """Allocate the commit number and directory name for the next write."""
        number = max((commit.number for commit in self.finished()), default=0) + 1
        commit = Commit(number, kind, uuid.uuid4().hex[:12], label)
        if not _COMMIT_FOLDER_PATTERN.fullmatch(commit.name):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        return commit

    def finish(self, commit: Commit) -> None:
        """Commit a fully written directory, unless a conflicting write has been committed since it began.

        Only an append and an upsert may run concurrently. This optimistic check guards against a job being
        started twice; it is not a lock and cannot detect two writes that commit simultaneously.
        """
        for other in self.finished():
            if other.number >= commit.number and {other.kind, commit.kind} != {
                APPEND,
                UPSERT,
            }:
                raise WriteConflictError(
                    f"{other.name} was written to {self.path} meanwhile. Run the job again."
                )
        files.touch(self.spark, f"{self.path}/_commits/{commit.name}")

    def folder(self, commit: Commit) -> str:
        """Return the path of the commit's data directory."""
        return f"{self.path}/{commit.name}"

    def obsolete_folders(self) -> list[str]:
        """Return superseded or abandoned directories. Deleting them is left to the data owner."""
        current = self.current()
        latest_number = current[-1].number if current else 0
        return [
            self.folder(commit)
            for commit in self._named_in(self.path)
            if commit.number < latest_number and commit not in current
        ]

    def _named_in(self, directory: str) -> list[Commit]:
        matches = filter(
            None,
            map(
                _COMMIT_FOLDER_PATTERN.fullmatch,
                files.list_names(self.spark, directory),
            ),
        )
        return [
            Commit(int(match[1]), match[2], match[3], match[4]) for match in matches
        ]


@contextmanager
def new_edition(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new directory and commit it as the latest version of ``path`` if the block succeeds."""
    commit_log = CommitLog(spark, path)
    commit = commit_log.begin(REPLACE)
    yield commit_log.folder(commit)
    commit_log.finish(commit)


def resolve_latest_version(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest version under ``path``, or ``path`` itself if it has no commits."""
    commit_log = CommitLog(spark, path)
    commits = commit_log.finished()
    return commit_log.folder(commits[-1]) if commits else path
