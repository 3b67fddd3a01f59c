"""A streaming source of polling rounds that uses the round number as its offset.

Spark checkpoints each micro-batch's offsets before running it. On restart, it therefore replays exactly the same
rounds if the batch was interrupted, and continues with the next rounds if it completed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

MAX_ROUND = 2**31 - 1

# Pickle this module by value so that the workers reading the source do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stream_rounds(
    spark: SparkSession, after: int, until: int = MAX_ROUND, per_batch: int = 1
) -> DataFrame:
    """Stream the rounds in ``(after, until]`` as one ``first_round``, ``last_round`` row per micro-batch.

    Spark does not pass the checkpointed offset to the source, so ``after`` must be the last completed round.
    """
    if per_batch < 1:
        raise ValueError("A batch needs at least one round.")
    spark.dataSource.register(RoundSource)
    return (
        spark.readStream.format(RoundSource.name())
        .options(after=after, until=until, per_batch=per_batch)
        .load()
    )


class RoundSource(DataSource):
    """The Python data source used by :func:`stream_rounds`."""

    @classmethod
    def name(cls) -> str:
        """Return the format name under which the source is registered."""
        return "polling_rounds"

    def schema(self) -> str:
        """Return the schema of an inclusive range of rounds."""
        return "first_round int, last_round int"

    def streamReader(self, schema: StructType) -> RoundReader:
        """Create a reader from the ``after``, ``until`` and ``per_batch`` options."""
        return RoundReader(
            *(int(self.options[name]) for name in ("after", "until", "per_batch"))
        )


class RoundReader(DataSourceStreamReader):
    """Reports the next rounds as available whenever Spark polls, so only the trigger controls the rate."""

    def __init__(self, after: int, until: int, per_batch: int):
        self._after = after
        self._until = until
        self._per_batch = per_batch
        self._handed_out = after

    def initialOffset(self) -> dict[str, int]:
        """Return the starting offset for a stream without a checkpoint."""
        return {"round_no": self._after}

    def latestOffset(self) -> dict[str, int]:
        """Return the end offset of the next micro-batch, which is never below an already planned round."""
        return {
            "round_no": max(
                self._handed_out, min(self._handed_out + self._per_batch, self._until)
            )
        }

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[InputPartition]:
        """Plan a single partition with the round range of a new or replayed micro-batch."""
        self._handed_out = max(self._handed_out, end["round_no"])
        return [InputPartition((start["round_no"] + 1, end["round_no"]))]

    def read(self, partition: InputPartition) -> Iterator[tuple[int, int]]:
        """Yield the micro-batch's single row."""
        yield partition.value
