"""Persist daily sketches of the distinct authors per symbol, used to estimate reach over any date range."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sharechatter.analytics.sketches import build_daily_reach_sketches
from sharechatter.sources.store import Store
from sharechatter.sources.tables import TableSpec

log = logging.getLogger(__name__)

DAILY_REACH = TableSpec(
    "daily_reach",
    {"post_date": "date", "symbol": "string", "posts": "bigint", "authors": "binary"},
    ("post_date", "symbol"),
)


def rebuild_daily_reach(store: Store, since: date | None = None) -> DataFrame:
    """Rebuild the sketches for all UTC days, or from ``since`` onwards, and return the full table.

    With ``since``, older posts are not read and the sketches for earlier days are left unchanged.
    """
    reach_table = store.table(DAILY_REACH)
    posts = store.posts.read()
    if since is None:
        written = reach_table.replace(build_daily_reach_sketches(posts))
    else:
        recent_posts = posts.filter(
            col("created_at") >= datetime.combine(since, time(), UTC)
        )
        written = reach_table.upsert(build_daily_reach_sketches(recent_posts))
    log.info("Saved %d daily summaries.", written.count)
    return reach_table.read()
