"""Intermediate results, written under ``spark.checkpoint.dir`` so that they outlive any executor.

A written table cuts the lineage like a checkpoint, and also gives the optimizer true sizes and
column pruning. Everything lies in one folder that this process makes, and goes when it ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from sharechatter import files
from sharechatter.session import settings

_OWN_FOLDER = f"sharechatter-{uuid.uuid4().hex}"

_NARROW_ROWS_PER_TASK = 1_000_000

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class WriteResult:
    """A DataFrame read back from its output path, with the metrics observed during the write."""

    rows: DataFrame
    path: str
    metrics: dict[str, Any]

    @property
    def count(self) -> int:
        """The number of rows written."""
        return self.metrics["count"]


class StagedResult(WriteResult):
    """An intermediate result materialized by :func:`stage`."""

    def discard(self) -> None:
        """Delete the staged files early. ``rows`` cannot be read afterwards."""
        _delete_path(self.rows.sparkSession, self.path)


def write_measured(rows: DataFrame, path: str, **metrics: Column) -> WriteResult:
    """Write rows to a new Parquet directory, computing the row count and ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    rows.observe(observation, expr("count(*) AS count"), *metric_columns).write.parquet(
        path
    )
    return WriteResult(
        rows.sparkSession.read.schema(rows.schema).parquet(path), path, observation.get
    )


def stage(
    rows: DataFrame, made_from: int | None = None, **metrics: Column
) -> StagedResult:
    """Materialize a DataFrame that is read several times or that ends a loop iteration.

    ``made_from`` is an optional upper bound on the number of narrow rows processed by the final step. It is used
    to coalesce small results into few tasks and files, regardless of the session's shuffle partition count.
    """
    if made_from is not None:
        rows = rows.coalesce(made_from // _NARROW_ROWS_PER_TASK + 1)
    result = write_measured(rows, scratch_path(rows.sparkSession, "stage"), **metrics)
    return StagedResult(result.rows, result.path, result.metrics)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage that is deleted when the process or the enclosing scope exits."""
    path = f"{_process_scratch_dir(spark, _shared_scratch_root(spark))}/{purpose}-{uuid.uuid4().hex}"
    if scope := _scope.get():
        scope.callback(_delete_path, spark, path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch paths allocated in the block on exit, so that long-running jobs do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each action. Intended for a block of large steps that are all staged."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _shared_scratch_root(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def _process_scratch_dir(spark: SparkSession, shared_folder: str) -> str:
    scratch_dir = f"{shared_folder.rstrip('/')}/{_OWN_FOLDER}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return scratch_dir


def _delete_path(spark: SparkSession, path: str) -> None:
    if f"/{_OWN_FOLDER}/" not in path:
        raise ValueError(f"{path} is not a scratch path of this process.")
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
