"""Corpus-wide fingerprint comparison that shuffles a few bytes per fingerprint without reshuffling the text.

Documents are hash-partitioned into shards of a few megabytes, and fingerprints into the same number of buckets.
As the corpus grows, their number increases while their size stays bounded. Each shard pre-aggregates its
fingerprints and sends one packed row (a packet) to each bucket, so a phrase common to all documents reaches its
bucket only once per shard. Buckets return their results in the same format. Spark shuffles the text once and
reuses that shuffle output in every step.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from sharechatter.llm.arrays import differs_from_previous, pack_binary, unpack_binary

SHARD_BYTES = 8 << 20

_ROW_OVERHEAD_BYTES = 32


class Shards:
    """Documents (``doc_id`` and ``text``) hash-partitioned into ``count`` shards of up to about ``shard_bytes``.

    Shards and buckets are assigned to partitions round-robin by id, so every task gets the same number of them
    and processes them one at a time.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES):
        spark = docs.sparkSession
        total_bytes = (
            docs.agg(
                F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES)
            ).first()[0]
            or 0
        )
        min_shards = max(
            total_bytes // shard_bytes + 1, spark.sparkContext.defaultParallelism
        )
        self._tasks = min(
            min_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.count = math.ceil(min_shards / self._tasks) * self._tasks
        shard = pmod(xxhash64("doc_id", "text"), lit(self.count)).cast("int")
        self._docs = self._by(
            "shard",
            docs.select(shard.alias("shard"), col("doc_id").cast("long"), "text"),
        )

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to the documents of each shard."""
        return self._docs.applyInArrow(lambda docs: func(docs), schema)

    def per_bucket(
        self, packets: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Group ``packets`` by bucket and apply ``func`` to each group."""
        return self._by("bucket", packets).applyInArrow(
            lambda group: func(group), schema
        )

    def apply_with(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents and the response packets by shard, and apply ``func`` to each pair of groups."""
        cogrouped = self._docs.cogroup(self._by("shard", responses))
        return cogrouped.applyInArrow(lambda docs, packets: func(docs, packets), schema)

    def _by(self, partition_col: str, df: DataFrame) -> GroupedData:
        return df.repartitionById(self._tasks, partition_col).groupBy(partition_col)


def to_bucket_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Reduce each hash to a bucket id in the high bits and a 32-bit key in the low bits.

    The key space grows with the number of buckets, so the collision rate is independent of corpus size.
    """
    return hashes % (num_buckets << 32)


class PacketCodec:
    """Encodes the entries exchanged between one shard and one bucket as a row with one binary column per field."""

    def __init__(self, **fields: type):
        self._fields = fields
        self.schema = ", ".join(
            ["shard int", "bucket int", *(f"{name} binary" for name in fields)]
        )

    def write(
        self, shard: np.ndarray | int, bucket: np.ndarray, **fields: np.ndarray
    ) -> pa.Table:
        """Pack consecutive entries with the same shard and bucket into one row."""
        shard = np.broadcast_to(shard, bucket.shape)
        starts = np.flatnonzero(
            differs_from_previous(shard) | differs_from_previous(bucket)
        )
        counts = np.diff(starts, append=len(bucket))
        packed = {
            name: pack_binary(fields[name].astype(dtype), counts)
            for name, dtype in self._fields.items()
        }
        return pa.table(
            {
                "shard": shard[starts].astype(np.int32),
                "bucket": bucket[starts].astype(np.int32),
                **packed,
            }
        )

    def read(self, packets: pa.Table) -> dict[str, np.ndarray]:
        """Unpack ``packets`` into arrays of ``shard``, ``bucket`` and each field, with one element per entry."""
        entries = {}
        for name, dtype in self._fields.items():
            entries[name], counts = unpack_binary(packets[name], dtype)
        return entries | {
            name: np.repeat(packets[name].to_numpy(), counts)
            for name in ("shard", "bucket")
        }

    def answer(self, entries: dict[str, np.ndarray], mask: np.ndarray) -> pa.Table:
        """Pack the entries selected by ``mask`` into response packets for their source shards."""
        return self.write(
            **{name: entries[name][mask] for name in ("shard", "bucket", *self._fields)}
        )


def get_bucket_keys(entries: dict[str, np.ndarray]) -> np.ndarray:
    """Reconstruct the full bucket keys from each entry's ``bucket`` and 32-bit ``key``."""
    return entries["bucket"].astype(np.uint64) << 32 | entries["key"]
