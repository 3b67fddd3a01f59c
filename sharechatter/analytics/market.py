"""Relate post activity to share prices and trading volumes.

A quote is a valid closing price, timestamped at that day's market close. A session runs from one quote of a ticker
(exclusive) to the next (inclusive), so posts made on a weekend or during a trading halt are assigned to the next
day with a price. Posts are pre-aggregated by ticker and day before any window function is applied, so they add at
most one row per calendar day to a window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    date_add,
    date_sub,
    greatest,
    lag,
    lead,
    lit,
    log1p,
    make_timestamp,
    month,
    posexplode,
    regr_intercept,
    regr_slope,
    stddev_pop,
    struct,
    try_divide,
    unix_micros,
    when,
    year,
)

from sharechatter.functions.times import (
    EXCHANGE_ZONE,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    to_local_time,
)
from sharechatter.operators.joins import join_dimension
from sharechatter.operators.mentions import (
    sum_for_class,
    explode_symbol_mentions,
    with_account_class,
)

CLOSING_HOUR = 16

# Length of the market model's estimation window before a surge, and the minimum number of sessions needed to fit it.
_ESTIMATION_SESSIONS = 60
_MIN_ESTIMATION_SESSIONS = 30


def returns_vs_talk(
    prices: DataFrame, posts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Correlate bot and human post counts per session with returns and volume changes at lags of -1, 0 and 1.

    Only sessions ending between the first and last stored post are included. A positive ``lag`` compares posts with
    later market moves. Correlations are null with fewer than three sessions or if either series is constant.
    """
    log_volume = log1p("volume")
    quotes = _compute_daily_returns(prices.filter("volume >= 0")).withColumn(
        "swing", log_volume - lag(log_volume).over(_ticker_date_window())
    )
    move = struct("return", "swing")
    sessions = _aggregate_session_posts(quotes, posts, accounts).withColumn(
        "moves",
        array(
            lag(move).over(_ticker_date_window()),
            move,
            lead(move).over(_ticker_date_window()),
        ),
    )
    min_micros, max_micros = posts.agg(
        *(agg_fn(unix_micros("created_at")) for agg_fn in (F.min, F.max))
    ).first()
    observed_sessions = sessions.filter(
        _closing_micros().between(lit(min_micros), lit(max_micros))
    )
    unpivot_expr = (
        "stack(2, 'bot', bot_posts, 'human', human_posts) AS (author_class, n)"
    )
    post_counts = observed_sessions.selectExpr("ticker", "moves", unpivot_expr)
    lagged_pairs = post_counts.select(
        "*", posexplode("moves").alias("place", "move")
    ).filter("move IS NOT NULL")
    return lagged_pairs.groupBy(
        "ticker", "author_class", (col("place") - 1).alias("lag")
    ).agg(
        count("*").alias("sessions"),
        F.sum("n").alias("posts"),
        _safe_correlation("n", "move.return").alias("return_corr"),
        _safe_correlation("n", "move.swing").alias("volume_corr"),
    )


def surge_returns(
    prices: DataFrame,
    posts: DataFrame,
    accounts: DataFrame,
    min_posts: int = 5,
    window: int = 5,
) -> DataFrame:
    """Run an event study of surges in post volume. A pump and dump appears as a gain followed by a reversal.

    A surge is a session with at least ``min_posts`` posts, and more than the previous ``window`` sessions combined.
    ``alpha`` and ``beta`` are the market model coefficients, fitted on the sessions before that pre-event window. The
    ``car_`` columns are cumulative abnormal returns for the pre-event window, the surge and the post-event window.
    """
    sessions = _aggregate_session_posts(
        _compute_daily_returns(prices), posts, accounts
    ).withColumn("market", _market_mean("return"))
    estimation_window = _ticker_date_window().rowsBetween(
        -window - _ESTIMATION_SESSIONS, -window - 1
    )
    market_varies = F.min("market").over(estimation_window) < F.max("market").over(
        estimation_window
    )
    can_fit = market_varies & (
        count("*").over(estimation_window) >= _MIN_ESTIMATION_SESSIONS
    )
    coefficients = {
        "alpha": regr_intercept("return", "market"),
        "beta": regr_slope("return", "market"),
    }
    fitted = sessions.withColumns(
        {
            name: when(can_fit, expr.over(estimation_window))
            for name, expr in coefficients.items()
        }
    )

    def sum_abnormal_returns(start: int, end: int) -> Column:
        frame = _ticker_date_window().rowsBetween(start, end)
        frame_size = end - start + 1
        expected_return = frame_size * col("alpha") + col("beta") * F.sum(
            "market"
        ).over(frame)
        return when(
            count("*").over(frame) == frame_size,
            F.sum("return").over(frame) - expected_return,
        )

    prior_posts = coalesce(
        F.sum("posts").over(_ticker_date_window().rowsBetween(-window, -1)), lit(0)
    )
    event_metrics = fitted.select(
        *("ticker", "trade_date", "posts", "bot_posts", "alpha", "beta"),
        sum_abnormal_returns(-window, -1).alias("car_before"),
        sum_abnormal_returns(0, 0).alias("car_event"),
        sum_abnormal_returns(1, window).alias("car_after"),
        ((col("posts") >= min_posts) & (col("posts") > prior_posts)).alias("is_surge"),
    )
    return event_metrics.filter("is_surge").drop("is_surge")


def tip_records(
    prices: DataFrame,
    posts: DataFrame,
    accounts: DataFrame,
    horizon: int = 5,
    max_wait_hours: int = 168,
) -> DataFrame:
    """Compute each author's track record: the forward and market-excess returns of the shares they mentioned.

    A tip is the first quote at or after a mention, provided it falls within ``max_wait_hours``. Repeated mentions
    before the same quote count as one tip. Its return is measured against the price ``horizon`` quotes later.
    """
    forward_return = (
        lead("close_price", horizon).over(_ticker_date_window()) / col("close_price")
        - 1
    )
    earliest_date = date_sub("trade_date", max_wait_hours // 24 + 1)
    start_date = greatest(
        date_add(lag("trade_date").over(_ticker_date_window()), 1), earliest_date
    )
    quotes = _compute_daily_returns(prices).withColumns(
        {"gain": forward_return, "opens": start_date}
    )
    with_excess = quotes.withColumn("excess", col("gain") - _market_mean("gain"))
    quotes_by_day = with_excess.selectExpr(
        "ticker",
        "trade_date",
        "gain",
        "excess",
        "explode(sequence(opens, trade_date)) AS day",
    )

    grouped_mentions = _get_mentions_by_closing_day(
        posts.filter("user_id IS NOT NULL")
    ).groupBy("ticker", "day", "user_id")
    candidates = join_dimension(
        grouped_mentions.agg(F.max(unix_micros("created_at")).alias("latest")),
        quotes_by_day,
        ["ticker", "day"],
    )
    within_max_wait = candidates.filter(
        _closing_micros() - col("latest")
        <= max_wait_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    )
    tips = within_max_wait.select("user_id", "ticker", "trade_date", "gain", "excess")
    author_stats = (
        tips.dropDuplicates(["user_id", "ticker", "trade_date"])
        .groupBy("user_id")
        .agg(
            count("*").alias("tips"),
            count_distinct("ticker").alias("tickers"),
            count("gain").alias("rated_tips"),
            count_if(col("gain") > 0).alias("rising_tips"),
            avg("gain").alias("mean_gain"),
            avg("excess").alias("mean_excess"),
        )
    )
    return author_stats.join(
        accounts.select("user_id", "cap_english"), "user_id", "left"
    )


def _ticker_date_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("trade_date")


def _market_mean(column: str) -> Column:
    return avg(column).over(Window.partitionBy("trade_date"))


def _compute_daily_returns(prices: DataFrame) -> DataFrame:
    valid_prices = prices.filter(
        "close_price > 0 AND close_price < double('Infinity')"
    ).repartition("ticker")
    quotes = valid_prices.select(
        "ticker", "trade_date", "close_price", "volume"
    ).distinct()
    return quotes.withColumn(
        "return",
        col("close_price") / lag("close_price").over(_ticker_date_window()) - 1,
    )


def _aggregate_session_posts(
    quotes: DataFrame, posts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each session's closing quote with its ``posts``, ``bot_posts`` and ``human_posts`` counts."""
    per_author = (
        _get_mentions_by_closing_day(posts)
        .groupBy("ticker", col("day").alias("trade_date"), "user_id")
        .count()
    )
    count_exprs = {
        "posts": F.sum("count"),
        **{
            f"{label}_posts": sum_for_class(label, "count")
            for label in ("bot", "human")
        },
    }
    by_day = with_account_class(per_author, accounts, census=posts).groupBy(
        "ticker", "trade_date"
    )
    timeline = quotes.unionByName(
        by_day.agg(*(expr.alias(name) for name, expr in count_exprs.items())), True
    )
    running_totals = timeline.withColumns(
        {
            name: coalesce(F.sum(name).over(_ticker_date_window()), lit(0))
            for name in count_exprs
        }
    )
    quote_totals = running_totals.filter("close_price IS NOT NULL")
    session_counts = quote_totals.withColumns(
        {
            name: col(name) - lag(name).over(_ticker_date_window())
            for name in count_exprs
        }
    )
    return session_counts.filter("posts IS NOT NULL")


def _get_mentions_by_closing_day(posts: DataFrame) -> DataFrame:
    """Return timestamped mentions with the ``day`` of the first closing time at or after each, trading day or not."""
    midnight_offset = F.expr(
        f"INTERVAL {24 - CLOSING_HOUR} HOURS - INTERVAL '0.000001' SECOND"
    )
    day = (
        (to_local_time(col("created_at"), EXCHANGE_ZONE) + midnight_offset)
        .cast("date")
        .alias("day")
    )
    mentions = explode_symbol_mentions(
        posts.filter("created_at IS NOT NULL"), "user_id", "created_at", day
    )
    return mentions.withColumnRenamed("symbol", "ticker")


def _closing_micros() -> Column:
    date_parts = year("trade_date"), month("trade_date"), F.day("trade_date")
    return unix_micros(
        make_timestamp(*date_parts, *map(lit, (CLOSING_HOUR, 0, 0, EXCHANGE_ZONE)))
    )


def _safe_correlation(x_col: str, y_col: str) -> Column:
    both_vary = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    stddev_product = stddev_pop(x_col) * stddev_pop(y_col)
    return when(
        both_vary & (count("*") >= 3),
        try_divide(covar_pop(x_col, y_col), stddev_product),
    )
