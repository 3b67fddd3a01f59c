"""The warehouse: posts and accounts as Spark catalog tables that can be queried by name from SQL.

Both are plain Parquet tables, bucketed and sorted by key, with Bloom filters on their ID columns. A join on the key
therefore never shuffles the stored rows, and a point lookup reads only the candidate row groups of a single bucket.
Posts can also be partitioned by day, so that an update rewrites only the affected partitions.

Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    pmod,
    to_json,
)

from sharechatter import files
from sharechatter.functions.times import utc_date
from sharechatter.operators.joins import estimated_bytes
from sharechatter.operators.ranking import first_per_key
from sharechatter.operators.spans import BatchRange
from sharechatter.schemas import to_ddl
from sharechatter.scratch import stage, write_measured
from sharechatter.sources.store import ACCOUNTS, POSTS
from sharechatter.sources.tables import TableSpec

log = logging.getLogger(__name__)

# Partition column of tables partitioned by day. Values are passed as strings, with None for the null partition.
DAY = "post_date"
Day = str | None

# Lookups of up to this many keys use a filter pushed down to the scan; larger lookups use a join.
FEW_KEYS = 1_000

# A batch with more rows per bucket than this is split across multiple tasks per bucket.
ROWS_PER_TASK = 100_000

_LAYOUT_FILE = "_layout.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FILTERED_IDS = ("tweet_id", "user_id")

_BUCKET_BYTES, _MAX_BUCKETS = 256 << 20, 4_096

# Warehouse and staging paths created by this process. Only files under these paths are ever deleted.
_made_here: set[str] = set()


@dataclass(frozen=True)
class WarehouseLayout:
    """The number of ``buckets`` per table and whether posts are partitioned ``by_day``. Fixed at creation."""

    buckets: int = 64
    by_day: bool = False

    @classmethod
    def fitting(cls, posts: DataFrame, by_day: bool = False) -> WarehouseLayout:
        """Choose a bucket count from the estimated size of ``posts``.

        Every partition has the full set of buckets, so the minimum is lower when partitioning by day.
        """
        return cls(
            min(
                max(estimated_bytes(posts) // _BUCKET_BYTES, 2 if by_day else 8),
                _MAX_BUCKETS,
            ),
            by_day,
        )


class Warehouse:
    """A catalog ``database`` with ``posts`` and ``accounts`` tables stored under ``location``.

    Opening it creates anything missing and preserves existing data, even if the catalog does not persist
    between sessions. A new warehouse requires an empty or nonexistent directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str,
        layout: WarehouseLayout | None = None,
    ):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"A database name may hold only letters, digits and '_': {database!r}"
            )
        self.spark = spark
        self.database = database
        self.location = files.to_absolute_path(spark, location)
        self.layout = self._saved_layout(layout or WarehouseLayout())
        if layout and layout != self.layout:
            raise ValueError(
                f"The warehouse at {location} was created with {self.layout}."
            )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_sql_string(self.location)}"
        )
        self.posts = CatalogTable(
            self, POSTS, "created_at" if self.layout.by_day else None
        )
        self.accounts = CatalogTable(self, ACCOUNTS)

    @classmethod
    def existing(cls, spark: SparkSession, database: str, location: str) -> Warehouse:
        """Open an existing warehouse. Raise if it is missing, so that a mistyped path does not create an empty one."""
        if not files.exists(spark, f"{location}/{_LAYOUT_FILE}"):
            raise FileNotFoundError(f"There is no warehouse at {location}.")
        return cls(spark, database, location)

    @property
    def replaced_folder(self) -> str:
        """The sibling directory where rewrites archive files from earlier runs. The owner must clean it up."""
        return f"{self.location}.replaced"

    def checkpoint_path(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, stored alongside the tables it tracks."""
        return f"{self.location}/_checkpoints/{job_name}"

    def refresh(self) -> None:
        """Refresh both tables to pick up writes from other sessions."""
        self.posts.refresh()
        self.accounts.refresh()

    def _saved_layout(self, layout: WarehouseLayout) -> WarehouseLayout:
        """Load the persisted layout, saving ``layout`` first if the warehouse is new.

        The layout is stored with the data because reading with a different bucket count gives incorrect joins.
        """
        layout_path = f"{self.location}/{_LAYOUT_FILE}"
        if not files.exists(self.spark, layout_path):
            if any(
                not name.startswith(_LAYOUT_FILE)
                for name in files.list_names(self.spark, self.location)
            ):
                raise ValueError(
                    f"{self.location} holds other data; a new warehouse needs an empty folder."
                )
            files.write_text(self.spark, layout_path, json.dumps(asdict(layout)))
            _made_here.add(self.location)
        return WarehouseLayout(**json.loads(files.read_text(self.spark, layout_path)))


class CatalogTable:
    """A bucketed warehouse table, partitioned by the UTC date of ``timestamp_column`` if one is given."""

    def __init__(
        self, warehouse: Warehouse, spec: TableSpec, timestamp_column: str | None = None
    ):
        self.spark, self.name, (self.key,) = (
            warehouse.spark,
            f"`{warehouse.database}`.{spec.name}",
            spec.keys,
        )
        self.location = f"{warehouse.location}/{spec.name}"
        self._warehouse = warehouse
        self._columns = spec.columns
        self._dated_by = timestamp_column
        self._drafts = f"{warehouse.location}/_rewrites"
        self._unfinished = f"{self._drafts}/{spec.name}.json"
        self._create_if_absent()

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the partitions in ``days``."""
        df = self.spark.table(self.name)
        if days is None:
            return df
        return df.filter(
            self.day().isin([day for day in days if day])
            | (self.day().isNull() & (None in days))
        )

    def refresh(self) -> None:
        """Refresh the table's partition and file listings, which the session otherwise caches on first read."""
        if self._dated_by:
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)

    def day(self) -> Column:
        """Return the partition date as a string column, which is always null for an unpartitioned table."""
        return (col(DAY) if self._dated_by else lit(None)).cast("string")

    def fragmented_days(self, files_per_bucket: int) -> list[Day]:
        """Return the partitions that average more than ``files_per_bucket`` files per bucket."""
        file_counts_df = (
            self.read()
            .groupBy(self.day().alias("day"))
            .agg(count_distinct("_metadata.file_path").alias("files"))
        )
        return get_distinct_days(
            file_counts_df.filter(
                col("files") > files_per_bucket * self._warehouse.layout.buckets
            )
        )

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in the single-column DataFrame ``keys``."""
        distinct_keys_df = keys.toDF(self.key).dropna().distinct()
        key_values = [key for (key,) in distinct_keys_df.take(FEW_KEYS + 1)]
        if len(key_values) <= FEW_KEYS:
            return self.read().filter(col(self.key).isin(key_values))
        in_range_df = self.read().filter(
            BatchRange(distinct_keys_df, self.key).holds(self.key)
        )
        return in_range_df.join(self.bucketed(distinct_keys_df), self.key, "left_semi")

    def bucketed(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` to match the table's bucketing, so that joining on the key needs no further shuffle."""
        return rows.repartition(self._warehouse.layout.buckets, self.key)

    def absent(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table, deduplicated by key. Rows with a null key are dropped.

        Only stored keys within the batch's key range are scanned. Among duplicates, an arbitrary row is kept. The join
        with the table runs one task per bucket, so for a large batch only the keys are joined against it.
        """
        self.finish_rewrite()
        non_null_df = rows.filter(isnotnull(self.key))
        staged_keys, key_range = BatchRange.staged(
            non_null_df.groupBy(self.key).count(),
            self.key,
            repeated=count_if(col("count") > 1),
        )
        deduplicated_df = (
            first_per_key(non_null_df, [self.key], [self.key])
            if staged_keys.metrics["repeated"]
            else non_null_df
        )
        stored_keys_df = key_range.narrow(self.read().select(self.key), self.key)
        if self._tasks_per_bucket(staged_keys.count) == 1:
            return self.bucketed(deduplicated_df).join(
                stored_keys_df, self.key, "left_anti"
            )
        matched_keys = stage(
            self.bucketed(staged_keys.rows.select(self.key)).join(
                stored_keys_df, self.key, "left_semi"
            )
        )
        missing_df = deduplicated_df.join(matched_keys.rows, self.key, "left_anti")
        return (
            missing_df
            if self._dated_by
            else self._by_bucket(missing_df, staged_keys.count - matched_keys.count)
        )

    def insert(self, rows: DataFrame) -> int:
        """Write the :meth:`absent` rows to new files and return their count. A retry inserts only the remaining rows."""
        return self._write(self._as_stored(self.absent(rows)))

    def append(self, rows: DataFrame) -> int:
        """Append rows without checking stored keys. They must have passed :meth:`absent` since the last write."""
        typed_df = self._as_stored(rows)
        return self._write(
            typed_df if self._dated_by else self._by_bucket(typed_df, rows.count())
        )

    def rewrite(self, rows: DataFrame, days: Collection[Day] = (None,)) -> None:
        """Overwrite the partitions in ``days`` with ``rows``, which may be derived from the table itself.

        Other partitions are untouched. The rows are staged first because an interrupted overwrite can leave a
        partition empty; the next job that writes to the table then completes the rewrite from the staged data.
        """
        staging_path = f"{self._drafts}/{uuid.uuid4().hex}"
        _made_here.add(staging_path)
        partitions_metric = to_json(
            collect_set(coalesce(self.day(), lit(_NULL_PARTITION)))
        )
        staged_partitions = json.loads(
            write_measured(
                self._as_stored(rows), staging_path, days=partitions_metric
            ).metrics["days"]
        )
        target_partitions = [day or _NULL_PARTITION for day in days]
        if unexpected_partitions := set(staged_partitions) - set(target_partitions):
            self._discard(staging_path)
            raise ValueError(
                f"Rows of {sorted(unexpected_partitions)} lie outside the days to rewrite."
            )
        manifest = {
            "draft": staging_path,
            "partitions": target_partitions,
            "emptied": sorted(set(target_partitions) - set(staged_partitions)),
        }
        files.write_text(self.spark, self._unfinished, json.dumps(manifest))
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete any pending rewrite whose data is fully staged. Call this before a read that feeds a write."""
        if not files.exists(self.spark, self._unfinished):
            return
        manifest = json.loads(files.read_text(self.spark, self._unfinished))
        if self._warehouse.location not in _made_here:
            for partition in manifest["partitions"]:
                self._set_aside(
                    f"{self.location}/{DAY}={partition}"
                    if self._dated_by
                    else self.location
                )
        staged_df = self.spark.read.schema(self.read().schema).parquet(
            manifest["draft"]
        )
        output_df = (
            self._by_day_and_bucket(staged_df)
            if self._dated_by
            else self.bucketed(staged_df)
        )
        output_df.write.insertInto(self.name, overwrite=True)
        # Dynamic partition overwrite only replaces partitions that receive rows, so clear the empty ones explicitly.
        for partition in manifest["emptied"] if self._dated_by else ():
            day_literal = (
                "NULL" if partition == _NULL_PARTITION else _quote_sql_string(partition)
            )
            null_exprs = ", ".join(
                f"CAST(NULL AS {data_type})" for data_type in self._columns.values()
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({DAY} = {day_literal}) SELECT {null_exprs} WHERE false"
            )
        files.rename(self.spark, self._unfinished, f"{manifest['draft']}/_done.json")
        self._discard(manifest["draft"])

    def _create_if_absent(self) -> None:
        options = {
            f"parquet.bloom.filter.enabled#{name}": "true"
            for name in _FILTERED_IDS
            if name in self._columns
        }
        options |= {
            "parquet.bloom.filter.adaptive.enabled": "true",
            "partitionOverwriteMode": "dynamic",
        }
        files.make_folder(self.spark, self.location)
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self._columns)}) USING parquet
            OPTIONS ({", ".join(f"'{name}' '{value}'" for name, value in options.items())})
            {f"PARTITIONED BY ({DAY} date)" if self._dated_by else ""}
            CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self._warehouse.layout.buckets:d} BUCKETS
            LOCATION {_quote_sql_string(self.location)}
            TBLPROPERTIES ('sharechatter.location' {_quote_sql_string(self.location)})"""
        )
        if (
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name} ('sharechatter.location')")
            .first()
            .value
            != self.location
        ):
            raise ValueError(
                f"The catalog has another table named {self.name}; choose another database."
            )
        self.refresh()

    def _write(self, rows: DataFrame) -> int:
        observation = Observation()
        output_df = self._by_day_and_bucket(rows) if self._dated_by else rows
        output_df.observe(observation, count("*").alias("rows")).write.insertInto(
            self.name
        )
        # Streaming micro-batches are written in a separate session, which does not invalidate this session's cache.
        self.spark.catalog.refreshTable(self.name)
        log.info("Added %d rows to %s.", observation.get["rows"], self.name)
        return observation.get["rows"]

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        typed_df = rows.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self._columns.items()
            )
        )
        return (
            typed_df.withColumn(DAY, utc_date(col(self._dated_by)))
            if self._dated_by
            else typed_df
        )

    def _tasks_per_bucket(self, row_count: int) -> int:
        return row_count // (self._warehouse.layout.buckets * ROWS_PER_TASK) + 1

    def _by_bucket(self, rows: DataFrame, row_count: int) -> DataFrame:
        """Repartition by key into a multiple of the bucket count, so that each task writes one file for one bucket."""
        return rows.repartition(
            self._warehouse.layout.buckets * self._tasks_per_bucket(row_count), self.key
        )

    def _by_day_and_bucket(self, rows: DataFrame) -> DataFrame:
        """Rebalance by day and bucket, splitting only large groups.

        This avoids small files, since each task writes one file per day and bucket that it holds.
        """
        with_bucket_df = rows.withColumn(
            "_bucket", pmod(F.hash(self.key), lit(self._warehouse.layout.buckets))
        )
        return with_bucket_df.hint("rebalance", DAY, "_bucket").drop("_bucket")

    def _discard(self, draft: str) -> None:
        if draft in _made_here:
            filesystem, hadoop_path = files.resolve_hadoop_path(self.spark, draft)
            filesystem.delete(hadoop_path, True)
        else:
            files.rename(
                self.spark,
                draft,
                f"{self._warehouse.replaced_folder}/{uuid.uuid4().hex}",
            )

    def _set_aside(self, path: str) -> None:
        if files.exists(self.spark, path):
            files.rename(
                self.spark,
                path,
                f"{self._warehouse.replaced_folder}/{uuid.uuid4().hex}",
            )
        files.make_folder(self.spark, path)


def get_distinct_days(rows: DataFrame) -> list[Day]:
    """Collect the distinct ``day`` values to the driver. This is safe because dates have low cardinality."""
    return rows.select("day").distinct().toArrow()["day"].to_pylist()


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
