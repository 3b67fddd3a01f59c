"""Registry of the queries and analyses that the CLI exposes by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sharechatter.analytics import authors as author_studies
from sharechatter.analytics import (
    coordination,
    market,
    network,
    scores,
    sentiment,
    sketches,
    tickers,
    validity,
)
from sharechatter.analytics.collection import integrity_audit
from sharechatter.learning.communities import ticker_communities
from sharechatter.plans import (
    authors,
    collection,
    exchange,
    live,
    models,
    scoring,
    shares,
    streams,
    warehouse,
)

# Predefined queries that run against a directory of input tables.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        collection,
        scoring,
        live,
        warehouse,
        exchange,
        streams,
        shares,
        authors,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Analyses that need only a store. Each takes a subset of ``listing``, ``posts`` and ``accounts``.
STUDIES: dict[str, Callable[..., DataFrame]] = {
    function.__name__: function
    for function in (
        tickers.bot_share,
        tickers.daily_activity,
        tickers.volume_spikes,
        tickers.top_authors,
        tickers.top_hashtags,
        tickers.cooccurrence,
        tickers.unlisted_symbols,
        tickers.human_response,
        sentiment.daily_sentiment,
        ticker_communities,
        author_studies.activity_profiles,
        author_studies.creation_cohorts,
        author_studies.market_hours,
        author_studies.activity_cube,
        author_studies.link_hosts,
        coordination.copied_text_campaigns,
        coordination.link_pairs,
        coordination.link_rings,
        coordination.lockstep_accounts,
        network.mention_flows,
        network.influence_rank,
        network.estimated_scores,
        network.core_depth,
        network.reply_threads,
        market.returns_vs_talk,
        market.surge_returns,
        market.tip_records,
        scores.histograms,
        scores.model_agreement,
        sketches.follower_quantiles,
        validity.bot_share_uncertainty,
        validity.search_term_undercount,
        validity.scan_priorities,
        integrity_audit,
    )
}
