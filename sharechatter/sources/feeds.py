"""Readers for feeds: landing directories that continuously receive files of payloads or scoring responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharechatter.schemas import Columns, to_ddl

# By default, Spark ignores a newly added file whose modification time is over a week older than the latest file's.
_UNLIMITED_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession, path: str, columns: Columns, file_format: str = "parquet"
) -> DataFrame:
    """Batch-read a ``parquet`` or ``json`` (JSON Lines) feed with the given schema.

    Spark reads missing columns as null, so a schema mismatch is detected by an all-null key (the first column).
    """
    df = (
        spark.read.schema(to_ddl(columns))
        .option("recursiveFileLookup", True)
        .load(path, file_format)
    )
    key = df.columns[0]
    if df.select(key).dropna().isEmpty() and not df.isEmpty():
        raise ValueError(
            f"No row under {path} has a value for {key}; are these the right files and format?"
        )
    return df


def stream_feed(
    spark: SparkSession,
    path: str,
    columns: Columns,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a feed as a stream. Files must be added atomically and in arrival order; each is read once."""
    reader = spark.readStream.schema(to_ddl(columns)).options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path, file_format)
