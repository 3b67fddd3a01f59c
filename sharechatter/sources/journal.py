"""Append-only Parquet logs of client responses and records set aside by jobs.

Each file is written atomically, so an interrupted job can read the existing records and request only the missing ones.
Like feeds, the journal is stored outside the warehouse: erasure does not apply to it, and its owner manages retention.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, floor

from sharechatter import files
from sharechatter.schemas import to_ddl
from sharechatter.sources.tables import TableSpec

# Rounds per partition for logs with a ``round_no`` column, so that each round scans only recent files.
ROUNDS_PER_FOLDER = 128
_PARTITION_COLUMN = "round_block"


class Journal:
    """A directory of logs on shared storage. Each log supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def read(self, spec: TableSpec, rounds: range | None = None) -> DataFrame:
        """Read a log, optionally filtered to a contiguous range of ``rounds``. A log that was never written is empty."""
        log_path = f"{self.root}/{spec.name}"
        files.make_folder(self.spark, log_path)
        df = self.spark.read.schema(
            to_ddl({**spec.columns, _PARTITION_COLUMN: "int"})
        ).parquet(log_path)
        if rounds is not None:
            first_round = rounds.start
            last_round = rounds.stop - 1
            partition_filter = col(_PARTITION_COLUMN).between(
                first_round // ROUNDS_PER_FOLDER, last_round // ROUNDS_PER_FOLDER
            )
            df = df.filter(
                partition_filter & col("round_no").between(first_round, last_round)
            )
        return df.drop(_PARTITION_COLUMN)

    def append(
        self, spec: TableSpec, df: DataFrame, **metrics: Column
    ) -> dict[str, Any]:
        """Append rows, matching columns by name. Return the ``count`` and ``metrics`` observed during the write."""
        typed_df = df.select(
            *(col(name).cast(data_type) for name, data_type in spec.columns.items())
        )
        partition_columns = (
            {_PARTITION_COLUMN: floor(col("round_no") / ROUNDS_PER_FOLDER)}
            if "round_no" in spec.columns
            else {}
        )
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        observed_df = typed_df.withColumns(partition_columns).observe(
            observation, count("*").alias("count"), *metric_columns
        )
        observed_df.write.partitionBy(*partition_columns).mode("append").parquet(
            f"{self.root}/{spec.name}"
        )
        return observation.get

    def add_missing(
        self, spec: TableSpec, df: DataFrame, rounds: range | None = None
    ) -> int:
        """Append rows whose key is not yet in the log and return their count.

        The output is rebalanced to avoid small files. Pass the rows' ``rounds`` to limit the scan of the log.
        """
        missing_df = df.join(self.read(spec, rounds), list(spec.keys), "left_anti")
        return self.append(spec, missing_df.select(*spec.columns).hint("rebalance"))[
            "count"
        ]

    def checkpoint_path(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, stored alongside the logs it tracks."""
        return f"{self.root}/checkpoints/{job_name}"
