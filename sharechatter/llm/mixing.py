"""Resample sources to target sizes using entropy balancing (Hainmueller, 2012).

Among all per-document sampling rates that meet each source's target, this picks those closest in relative entropy
to using every document once. The solution is ``min(max_copies, exp(tilt * size))``, with one tilt per source, so long
documents absorb most of the adjustment. The tilts minimise the convex dual, whose gradient and diagonal Hessian are
sums over documents, so each Newton step is one Spark aggregation. Sources are never collected to the driver, so this
scales to millions of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from sharechatter.llm.words import word_count
from sharechatter.operators.joins import lookup_join
from sharechatter.operators.ranking import number_rows
from sharechatter.scratch import StagedResult, stage

_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: each source's ``source_size``, ``target``, ``tilt`` and priority cutoffs for rounding up."""

    sources: StagedResult
    measured: DataFrame
    size: Column
    max_copies: int
    seed: int

    def allocations(self) -> DataFrame:
        """Return ``size``, ``rate``, ``copies`` and the source's size and target for every row used in fitting."""
        allocated_df = self._rounded(self.measured)
        return allocated_df.select(
            "doc_id", "key.source", "size", "source_size", "target", "rate", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the resampled corpus, with each row unchanged and repeated ``copies`` times."""
        allocated_df = self._rounded(
            _with_size(docs, self.size, self.seed, struct("*").alias("row"))
        )
        return allocated_df.select(inline(array_repeat("row", col("copies"))))

    def _rounded(self, df: DataFrame) -> DataFrame:
        is_rounded_up = expr(
            "(priority <= cutoff OR priority = top_up.priority) IS TRUE"
        )
        rates_df = _with_sampling_rate(df, self.sources, self.max_copies).withColumn(
            "is_up", is_rounded_up
        )
        if self.sources.metrics["split_ties"]:
            is_split_tie = expr(
                "(priority = top_up.priority AND top_up.taken < top_up.tied) IS TRUE"
            )
            rates_df = rates_df.filter(~is_split_tie).unionByName(
                _round_up_tied_rows(rates_df.filter(is_split_tie))
            )
        return rates_df.selectExpr("*", "int(floor(rate)) + int(is_up) AS copies")


def fit_mixture(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Fit a mixture of ``scale`` times the corpus size, split across sources by ``weights`` (``source``, ``weight``).

    ``size`` defaults to the word count of the full ``text``. Each target is capped at ``max_copies`` times its source's
    size, and the excess is redistributed by weight. Rates are rounded in a pseudorandom order derived from ``doc_id``
    and ``seed``, so results are deterministic and each source ends up within half a document of its target.

    A null ``source`` is treated as its own source. Sources without a positive weight and documents with a null or zero
    size are excluded. Multiple weights for a source are summed. Rows with a null id are hashed by text. Duplicate rows
    all count and share a priority; if the target falls within such a group, only as many as fit are rounded up.
    """
    if scale < 0 or max_copies < 1:
        raise ValueError(
            "The scale must not be negative, and at least one copy must be allowed."
        )
    size = word_count("text") if size is None else size
    sized_docs = stage(_with_size(docs, size, seed), total=F.sum("size"))
    histogram = stage(sized_docs.rows.groupBy("key", "size").count(), sized_docs.count)
    source_stats_df = histogram.rows.groupBy("key").agg(
        expr("sum(size * count) AS source_size"),
        expr("ceil(sqrt(sum(count))) AS bins"),
        expr("min(nullif(size, 0)) AS shortest"),
        expr("max(size) AS longest"),
        expr(
            "try_divide(sum(double(size) * size * count), sum(size * count)) AS typical"
        ),
    )
    grouped_weights = weights.filter("weight > 0").groupBy(
        struct("source").alias("key")
    )
    sources = stage(
        source_stats_df.join(
            grouped_weights.agg(expr("double(sum(weight)) AS weight")), "key", "left"
        ),
        histogram.count,
    )
    targets_df = _compute_capped_targets(
        sources.rows, scale * (sized_docs.metrics["total"] or 0), max_copies
    )
    tilts = _solve_tilts(histogram, targets_df, max_copies)
    solution_df = tilts.rows.join(
        _compute_priority_cutoffs(
            _with_sampling_rate(sized_docs.rows, tilts, max_copies), sized_docs.count
        ),
        "key",
        "left",
    )
    split_ties = expr("count_if(top_up.taken < top_up.tied)")
    return Mixture(
        stage(solution_df, sized_docs.count, split_ties=split_ties),
        sized_docs.rows,
        size,
        max_copies,
        seed,
    )


def assign_cyclic_weights(docs: DataFrame, cycle: list[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    order = asc_nulls_last("source")
    partitioned_df = (
        docs.select("source")
        .distinct()
        .repartitionByRange(order)
        .withColumn("block", spark_partition_id())
    )
    numbered_df = number_rows(
        stage(partitioned_df).rows, col("block"), [order], "place"
    )
    return numbered_df.select(
        "source",
        get(lit(cycle), (col("place") % len(cycle)).cast("int")).alias("weight"),
    )


def _with_size(
    docs: DataFrame, size: Column, seed: int, *extra_cols: Column
) -> DataFrame:
    """Add the size, sampling hash (``lot``) and join key. Wrapping ``source`` in a struct makes joins null-safe."""
    clamped_size = greatest(size.cast("long"), lit(0)).alias("size")
    fallback_id = expr(
        "if(doc_id IS NULL, text, NULL)" if "text" in docs.columns else "NULL"
    ).alias("lot")
    sized_df = docs.select(
        "doc_id", struct("source").alias("key"), clamped_size, fallback_id, *extra_cols
    )
    return sized_df.withColumn("lot", xxhash64("doc_id", "size", lit(seed), "lot"))


def _compute_capped_targets(
    sources_df: DataFrame, total_size: float, max_copies: int
) -> DataFrame:
    """Compute targets by water-filling: raise the size per unit weight until uncapped sources absorb the remainder."""
    weighted_df = sources_df.filter("weight > 0")
    cap = col("source_size") * float(max_copies)
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight >= cap
        agg_exprs = F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        capped_size, uncapped_weight = weighted_df.agg(*agg_exprs).first()
        next_size_per_weight = (
            (total_size - (capped_size or 0.0)) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight:
            return sources_df.withColumn(
                "target", least(cap, coalesce("weight", lit(0.0)) * size_per_weight)
            )
        size_per_weight = next_size_per_weight


def _solve_tilts(
    histogram: StagedResult, targets_df: DataFrame, max_copies: int
) -> StagedResult:
    """Solve the dual for all sources at once with Newton's method, bisecting when a step leaves the bracket."""
    # The tilt is bracketed by the values that would give the shortest and the longest document the mean rate.
    log_rate = log(try_divide("target", "source_size"))
    bounds = [try_divide(log_rate, col(name)) for name in ("shortest", "longest")]
    initial_tilt = (
        when(col("target") == 0, float("-inf"))
        .when(col("target") >= col("source_size") * max_copies, float("inf"))
        .otherwise(log_rate / col("typical"))
    )
    source_cols = ["key", "source_size", "target", "bins"]
    bracket = least(*bounds).alias("low"), greatest(*bounds).alias("high")
    state = stage(targets_df.select(*source_cols, initial_tilt.alias("tilt"), *bracket))

    rate = _sampling_rate(max_copies)
    tilt = col("tilt")
    gradient = col("gradient")
    expected_size = rate * col("size") * col("count")
    is_converged = F.abs(gradient) <= _TOLERANCE * col("target")
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(gradient, col("curvature"))
    next_tilt = (
        when(is_converged, tilt)
        .when((newton_tilt > low) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        terms_df = lookup_join(
            histogram.rows, state.rows, ["key"], table_rows=state.count
        )
        derivatives_df = terms_df.groupBy(*source_cols, "tilt", "low", "high").agg(
            (F.sum(expected_size) - col("target")).alias("gradient"),
            F.sum(when(rate < max_copies, expected_size * col("size"))).alias(
                "curvature"
            ),
        )
        updated_df = derivatives_df.select(
            *source_cols,
            next_tilt.alias("tilt"),
            low.alias("low"),
            high.alias("high"),
            is_converged.alias("solved"),
        )
        previous_state = state
        state = stage(updated_df, histogram.count, solved=count_if("solved"))
        previous_state.discard()
        if state.metrics["solved"] == state.count:
            return state
    raise ArithmeticError(f"The mix did not converge in {_MAX_NEWTON_STEPS} steps.")


def _sampling_rate(max_copies: int) -> Column:
    return expr(f"if(size = 0, 0D, least({max_copies:d}D, exp(tilt * size)))")


def _with_sampling_rate(
    df: DataFrame, sources: StagedResult, max_copies: int
) -> DataFrame:
    """Add ``rate`` and, for non-integer rates, a Pareto sampling ``priority`` (Rosén, 1997).

    The priority is below 1/2 with probability equal to the fractional part of the rate.
    """
    joined_df = lookup_join(
        df, sources.rows, ["key"], table_rows=sources.count, spread_by=["doc_id"]
    )
    uniform = (shiftrightunsigned("lot", 12) + 0.5) / float(1 << 52)
    fraction = col("rate") % 1
    odds_numerator = uniform * (1 - fraction)
    odds_denominator = fraction * (1 - uniform)
    rates_df = joined_df.withColumn("rate", _sampling_rate(max_copies))
    return rates_df.withColumn(
        "priority",
        when(fraction > 0, odds_numerator / (odds_numerator + odds_denominator)),
    )


def _compute_priority_cutoffs(rates_df: DataFrame, row_count: int) -> DataFrame:
    """Compute each source's priority ``cutoff`` that fits the target, and the ``top_up`` that best fills the remainder.

    Sizes are first aggregated into priority bins, and only the bin in which the target falls is sorted, so each window
    partition holds about the square root of a source's document count. Of the ``tied`` rows at the top-up priority,
    ``taken`` are rounded up.
    """
    binned_df = rates_df.withColumn("bin", expr("floor(priority * bins)"))
    bin_totals_df = binned_df.groupBy("key", "target", "bin").agg(
        expr("sum(size * floor(rate)) AS certain"),
        expr("sum(if(bin IS NULL, 0, size)) AS optional"),
    )
    source_window = Window.partitionBy("key")
    size_before_bin = (
        F.sum("certain").over(source_window)
        + F.sum("optional").over(source_window.orderBy("bin"))
        - col("optional")
    )
    eligible_bins_df = bin_totals_df.select(
        "key", "bin", (col("target") - size_before_bin).alias("room")
    ).filter("room > 0 AND bin >= 0")
    boundary_bins = stage(
        eligible_bins_df.groupBy("key").agg(
            F.max("bin").alias("bin"), F.min("room").alias("room")
        ),
        row_count,
    )

    boundary_df = lookup_join(
        binned_df,
        boundary_bins.rows,
        ["key", "bin"],
        table_rows=boundary_bins.count,
        spread_by=["doc_id"],
    )
    remaining_size = col("room") - F.sum("size").over(source_window.orderBy("priority"))
    priority_totals_df = boundary_df.groupBy(
        "key", "bin", "bins", "room", "priority"
    ).agg(F.sum("size").alias("size"))
    by_source = priority_totals_df.withColumn("spare", remaining_size).groupBy("key")
    agg_exprs = (
        "max(if(spare >= 0, priority, bin / bins)) AS cutoff",
        "min(if(spare >= 0, spare, room)) AS gap",
    )
    cutoffs = stage(by_source.agg(*map(expr, agg_exprs)), row_count)

    above_cutoff_df = lookup_join(
        rates_df, cutoffs.rows, ["key"], table_rows=cutoffs.count, spread_by=["doc_id"]
    ).filter("priority > cutoff")
    tie_counts_df = above_cutoff_df.groupBy("key", "gap", "priority", "size").agg(
        count("*").alias("tied")
    )
    candidates_df = tie_counts_df.withColumn(
        "taken", expr("least(tied, bigint(round(gap / size)))")
    )
    residuals_df = candidates_df.withColumn(
        "miss", expr("abs(taken * size - gap)")
    ).filter("miss < gap")
    top_ups_df = residuals_df.groupBy("key").agg(
        expr("min(struct(miss, priority, taken, tied)) AS top_up")
    )
    return cutoffs.rows.join(top_ups_df, "key", "left").drop("gap")


def _round_up_tied_rows(tied_df: DataFrame) -> DataFrame:
    """Round up each source's first ``top_up.taken`` tied rows. Tie groups can be huge, so number them per partition."""
    indexed_df = stage(
        tied_df.withColumns(
            {"task": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    ).rows
    offset = F.sum("count").over(Window.partitionBy("key").orderBy("task")) - col(
        "count"
    )
    offsets_df = (
        indexed_df.groupBy("key", "task")
        .count()
        .select("key", "task", offset.alias("earlier"))
    )
    row_number = col("earlier") + F.row_number().over(
        Window.partitionBy("key", "task").orderBy("serial")
    )
    return (
        indexed_df.join(offsets_df, ["key", "task"])
        .withColumn("is_up", row_number <= col("top_up.taken"))
        .select(tied_df.columns)
    )
