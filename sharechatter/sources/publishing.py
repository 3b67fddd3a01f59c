"""Publish output for downstream tools that expect plain files at a stable path."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from sharechatter import files

_CURRENT = "data"
_DRAFTS = "_drafts"
_EARLIER = "_earlier"


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new staging path and promote it to ``<path>/data`` if the block succeeds.

    Nothing is deleted: the previous version is archived under ``<path>/_earlier``. The swap is not atomic, so
    readers see no data between the two renames, which take as long as a copy on an object store.
    """
    path = path.rstrip("/")
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    yield f"{path}/{_DRAFTS}/{version}"
    if files.exists(spark, f"{path}/{_CURRENT}"):
        files.rename(spark, f"{path}/{_CURRENT}", f"{path}/{_EARLIER}/{version}")
    files.rename(spark, f"{path}/{_DRAFTS}/{version}", f"{path}/{_CURRENT}")


def resolve_published_path(spark: SparkSession, path: str) -> str:
    """Return the published data directory under ``path``, or ``path`` itself if there is none."""
    data_path = f"{path.rstrip('/')}/{_CURRENT}"
    return data_path if _CURRENT in files.list_names(spark, path) else path
