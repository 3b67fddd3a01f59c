"""Keyed tables backed by Parquet directories. Inserts use anti-joins; upserts are merged on read."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from sharechatter import files
from sharechatter.operators.ranking import first_per_key
from sharechatter.operators.spans import BatchRange
from sharechatter.schemas import Columns, to_ddl
from sharechatter.scratch import WriteResult, write_measured
from sharechatter.sources.commits import APPEND, REPLACE, UPSERT, CommitLog

DEFINITION_FILE = "_table.json"

# Tombstone flag: upserting a row with this flag set deletes its key from the table.
DELETED_COLUMN = "_deleted"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and non-null primary key columns."""

    name: str
    columns: Columns
    keys: tuple[str, ...] = ()


class TransactionalTable:
    """A table with atomic writes.

    A write with a ``label`` is idempotent: retrying it returns the rows from the original write.
    One job may insert while one other job updates; :meth:`replace` and :meth:`compact` require exclusive
    access. This is not enforced: concurrent inserts can both see a key as missing and create duplicates.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = json.loads(files.read_text(spark, f"{path}/{DEFINITION_FILE}"))
        self.spark = spark
        self.log = CommitLog(spark, path)
        self.columns: Columns = definition["columns"]
        self.keys: list[str] = definition["keys"]
        self._origin: str | None = definition["origin"]

    @classmethod
    def create_if_absent(
        cls, spark: SparkSession, path: str, spec: TableSpec, origin: str | None = None
    ) -> TransactionalTable:
        """Open or create a table. A new table is seeded with the Parquet data at ``origin``, which is read in place."""
        if origin and not files.exists(spark, origin):
            raise FileNotFoundError(f"There is no data at {origin}.")
        origin = origin and files.to_absolute_path(spark, origin)
        if not files.exists(spark, f"{path}/{DEFINITION_FILE}"):
            definition = {
                "columns": dict(spec.columns),
                "keys": spec.keys,
                "origin": origin,
            }
            files.write_text(
                spark, f"{path}/{DEFINITION_FILE}", json.dumps(definition, indent=1)
            )
        table = cls(spark, path)
        if origin and origin != table._origin:
            raise ValueError(
                f"The table at {path} exists already and did not start from {origin}."
            )
        return table

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``key_filter`` must filter on key columns only. It is applied at the scan, so only matching rows are
        shuffled when upserts are merged.
        """
        commits = self.log.current()
        base_commits = list(takewhile(lambda commit: commit.kind != UPSERT, commits))
        base_df = self._scan(
            [self.log.folder(commit) for commit in base_commits], self.columns
        )
        if self._origin and not any(commit.kind == REPLACE for commit in base_commits):
            base_df = base_df.unionByName(self._scan([self._origin], self.columns))
        change_paths = [
            self.log.folder(commit) for commit in commits[len(base_commits) :]
        ]
        return (
            self._with_changes(key_filter(base_df), change_paths, key_filter)
            if change_paths
            else key_filter(base_df)
        )

    def read_within(self, *key_ranges: BatchRange) -> DataFrame:
        """Read the rows whose leading key columns fall within ``key_ranges``.

        The result may include rows outside the ranges, though few for a large table.
        """

        def filter_by_key_ranges(df: DataFrame) -> DataFrame:
            for key_range, key in zip(key_ranges, self.keys, strict=False):
                df = key_range.narrow(df, key)
            return df

        return self.read(filter_by_key_ranges)

    def appended(self) -> DataFrame:
        """Return the rows appended since the table was created or last replaced, ignoring later upserts."""
        commits = [commit for commit in self.log.current() if commit.kind == APPEND]
        return self._scan([self.log.folder(commit) for commit in commits], self.columns)

    def absent(self, df: DataFrame, *key_ranges: BatchRange) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table.

        If their leading key columns are known to fall within ``key_ranges``, only that part of the table is
        scanned. For keys that increase over time, this limits the anti-join to recent data.
        """
        return df.join(
            self.read_within(*key_ranges).select(*self.keys), self.keys, "left_anti"
        )

    def append(self, df: DataFrame, label: str | None = None) -> WriteResult:
        """Append rows, matching columns by name. Filter them with :meth:`absent` first to keep keys unique."""
        with self._writing(APPEND, df, label) as result:
            return result

    def appending(self, df: DataFrame) -> AbstractContextManager[WriteResult]:
        """Write rows on entering the block, and commit the append only if the block succeeds."""
        return self._writing(APPEND, df, None)

    def upsert(self, df: DataFrame, label: str | None = None) -> WriteResult:
        """Insert or overwrite one full row per key, without rewriting existing files."""
        changes_df = (
            df
            if DELETED_COLUMN in df.columns
            else df.withColumn(DELETED_COLUMN, lit(False))
        )
        with self._writing(UPSERT, changes_df, label) as result:
            return result

    def replace(self, df: DataFrame) -> WriteResult:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        with self._writing(REPLACE, df, None) as result:
            return result

    def compact(self) -> WriteResult:
        """Rewrite the table in key order, applying upserts and merging small files."""
        df = self.read()
        return self.replace(
            df.orderBy(*self.keys) if self.keys else df.hint("rebalance")
        )

    def labels(self) -> set[str]:
        """Return the labels of all committed writes."""
        return {commit.label for commit in self.log.finished() if commit.label}

    @contextmanager
    def _writing(
        self, commit_kind: str, df: DataFrame, label: str | None
    ) -> Iterator[WriteResult]:
        columns = self._columns_of(commit_kind)
        if label and (
            existing_commits := [
                commit for commit in self.log.finished() if commit.label == label
            ]
        ):
            commit_path = self.log.folder(existing_commits[0])
            committed_df = self._scan([commit_path], columns)
            yield WriteResult(
                committed_df, commit_path, {"count": committed_df.count()}
            )
            return
        commit = self.log.begin(commit_kind, label)
        typed_df = df.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in columns.items()
            )
        )
        result = write_measured(typed_df, self.log.folder(commit))
        yield result
        if result.count or label or commit_kind == REPLACE:
            self.log.finish(commit)

    def _with_changes(
        self,
        base_df: DataFrame,
        paths: list[str],
        key_filter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        changes_df = key_filter(
            self._scan(paths, self._columns_of(UPSERT)).selectExpr(
                "*", "_metadata.file_path AS _file"
            )
        )
        unchanged_df = base_df.join(
            changes_df.select(*self.keys), self.keys, "left_anti"
        )
        if len(paths) > 1:
            # Directory names start with the commit number, so the path that sorts last is the latest.
            changes_df = first_per_key(changes_df, self.keys, [desc("_file")])
        return (
            changes_df.filter(f"{DELETED_COLUMN} IS NOT TRUE")
            .drop(DELETED_COLUMN, "_file")
            .unionByName(unchanged_df)
        )

    def _columns_of(self, commit_kind: str) -> Columns:
        return (
            {**self.columns, DELETED_COLUMN: "boolean"}
            if commit_kind == UPSERT
            else self.columns
        )

    def _scan(self, paths: list[str], columns: Columns) -> DataFrame:
        if paths:
            return self.spark.read.schema(to_ddl(columns)).parquet(*paths)
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
        return self.spark.range(0).selectExpr(*null_exprs).filter("false")
