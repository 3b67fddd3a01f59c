"""Near-duplicate grouping using an exact Jaccard join of word shingles on PartEnum signatures.

Sets that share a signature are candidates, but the pairs within a near-duplicate group are never enumerated. Each
set is first compared with the leaders of a few of its signatures, which connects almost every group at linear cost.
That leaves the signatures that span multiple components. Their sets are packed into blocks, and blocks that share a
signature are compared within a task, so candidate pairs are never materialized as rows. Every link is therefore
either found or redundant because its sets are already connected. Link counting skips the leader step and compares
the blocks directly.

A block is replicated to every block it is compared with, so it is delta-encoded to reduce shuffle size: the shingles
common to its family are sent once, and each set is sent as its difference from them.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)

from sharechatter.llm.arrays import (
    differs_from_previous,
    from_list_array,
    counts_to_offsets,
    concat_ranges,
    counts_to_row_indices,
    to_list_array,
)
from sharechatter.llm.documents import drop_rows
from sharechatter.llm.partenum import add_signatures
from sharechatter.llm.shards import SHARD_BYTES
from sharechatter.llm.shingles import build_shingle_sets
from sharechatter.operators.graphs import symmetrize_edges, connected_components
from sharechatter.operators.joins import lookup_join, tiled_join
from sharechatter.operators.ranking import first_per_key, top_per_key
from sharechatter.scratch import StagedResult, shuffle_cleanup, stage

TILE_SHINGLES = 250_000

_VOTING_SIGNATURES = 16
_LEADERS_TRIED = 2

# Fixed weight added to each set's shingle count, which limits how many tiny sets fit in a tile.
_SET_OVERHEAD = 250

# Minimum weight of a set as a fraction of its size, however small its delta. This bounds the size of a decoded tile.
_LEAST_WEIGHT = 1 / 8

# Number of sets sampled per family; its core is the shingles found in a majority of them. Affects only shuffle size.
_CORE_VOTERS = 8

_SHINGLES_PER_PRODUCT = 4096


def near_copy_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    shard_bytes: int = SHARD_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Each ``text`` is represented as its set of distinct ``width``-word shingles, with A-Z lower-cased. A shorter text
    becomes a single shingle, and long texts are not truncated. Two documents are linked when their Jaccard similarity
    is at least ``threshold``. Shingles are compared by their 64-bit hashes.

    Rows with null or blank text have no links. Rows with a null id have no links and a null component. Rows with the
    same id belong to the same component.
    """
    similarity = _validate_similarity_params(width, threshold)
    with shuffle_cleanup(docs.sparkSession):
        sets = stage(build_shingle_sets(docs, width, similarity, shard_bytes))
        candidates = sets.rows.filter("digest IS NOT NULL")
        distinct_sets = first_per_key(candidates, ["digest"], ["doc_id"])
        signed_sets = stage(
            add_signatures(distinct_sets, similarity),
            signatures=F.sum(size("signatures")),
        )
        links = _link_identical_sets(candidates, sets.count).union(
            _link_to_signature_leaders(signed_sets, similarity)
        )
        components = _find_connected_components(
            links, (1 + _LEADERS_TRIED) * sets.count
        )
        if cross_edges := _find_cross_component_edges(
            signed_sets, components, similarity, tile_shingles
        ):
            components = _find_connected_components(
                components.rows.union(cross_edges.rows),
                components.count + cross_edges.count,
            )
        signed_sets.discard()
    return _with_component(sets.rows, components).selectExpr(
        "doc_id", "size AS n_shingles", "component AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per :func:`near_copy_groups` group, plus all rows with a null id."""
    groups = near_copy_groups(docs, width, threshold).filter("doc_id IS NOT NULL")
    keep_flags = groups.groupBy(
        col("doc_id").alias("key"), expr("doc_id = component_id AS kept")
    ).count()
    return drop_rows(docs, col("doc_id"), keep_flags.filter("NOT kept OR count > 1"))


def count_near_copies(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    shard_bytes: int = SHARD_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``n_links``, the number of other rows it links to directly.

    Links are defined as in :func:`near_copy_groups`, so rows with null or blank text or a null id have none. Duplicate
    rows link to each other. Identical sets are deduplicated before comparison. Unlike grouping, counting must compare
    all distinct sets that share a signature: tile size is bounded, but the total work is quadratic in the number of
    such sets.
    """
    similarity = _validate_similarity_params(width, threshold)
    with shuffle_cleanup(docs.sparkSession):
        sets = stage(build_shingle_sets(docs, width, similarity, shard_bytes))
        candidates = sets.rows.filter("digest IS NOT NULL")
        digest_counts = candidates.groupBy("digest").agg(F.count("*").alias("copies"))
        digest_groups = stage(
            digest_counts.withColumn("component", monotonically_increasing_id()),
            sets.count,
        )
        representatives = first_per_key(candidates, ["digest"], ["doc_id"])
        distinct_sets = lookup_join(
            representatives,
            digest_groups.rows,
            ["digest"],
            table_rows=digest_groups.count,
        )
        rekeyed_sets = distinct_sets.withColumn("doc_id", col("component"))
        signed_sets = stage(
            add_signatures(rekeyed_sets, similarity),
            signatures=F.sum(size("signatures")),
        )
        singletons = signed_sets.rows.withColumn("component", col("doc_id"))
        weighted_sets = lookup_join(
            singletons,
            digest_groups.rows,
            ["component"],
            table_rows=digest_groups.count,
        )
        link_counts = digest_groups.rows.selectExpr(
            "component", "copies - 1 AS n_links"
        )
        if tiles := _tiles(
            weighted_sets,
            signed_sets.metrics["signatures"],
            similarity,
            tile_shingles,
            "copies",
        ):
            tile_counts = tiles.applyInArrow(
                lambda tile: _count_similar_sets(tile, similarity),
                "component long, n_links long",
            )
            link_counts = link_counts.union(tile_counts)
        totals = link_counts.groupBy("component").agg(F.sum("n_links").alias("n_links"))
        digest_links = stage(
            totals.filter("n_links > 0")
            .join(digest_groups.rows, "component")
            .select("digest", "n_links")
        )
        signed_sets.discard()
    rows = lookup_join(
        sets.rows,
        digest_links.rows,
        ["digest"],
        "left",
        table_rows=digest_links.count,
        spread_by=["doc_id"],
    )
    return rows.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(n_links, 0) AS n_links"
    )


def _validate_similarity_params(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0.001 <= threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be from 0.001 to 1."
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _link_identical_sets(sets: DataFrame, count: int) -> DataFrame:
    rows = sets.select("doc_id", "digest")
    groups = rows.groupBy("digest").agg(
        F.min("doc_id").alias("target"), F.count("*").alias("members")
    )
    duplicates = stage(groups.filter("members > 1"), count)
    return lookup_join(
        rows, duplicates.rows, ["digest"], table_rows=duplicates.count
    ).selectExpr("doc_id AS source", "target")


def _link_to_signature_leaders(
    signed_sets: StagedResult, similarity: Fraction
) -> DataFrame:
    """Link sets to similar signature leaders. A leader has the most slack, so it is compatible with the most sets."""
    signature = explode(F.slice("signatures", 1, _VOTING_SIGNATURES)).alias("signature")
    votes = signed_sets.rows.select("doc_id", "slack", signature)
    leaders = votes.groupBy("signature").agg(
        F.max(struct("slack", "doc_id")).alias("leader")
    )
    eligible_votes = lookup_join(votes, leaders, ["signature"]).filter(
        "doc_id <> leader.doc_id AND slack + leader.slack >= 0"
    )
    vote_counts = eligible_votes.groupBy(
        col("doc_id").alias("source"), col("leader.doc_id").alias("target")
    ).count()
    top_leaders = top_per_key(
        vote_counts, ["source"], [desc("count"), "target"], _LEADERS_TRIED, "choice"
    )
    pairs = stage(
        top_leaders.select("source", "target"), _VOTING_SIGNATURES * signed_sets.count
    )

    def select_join_side(side: str) -> DataFrame:
        return signed_sets.rows.selectExpr(
            f"doc_id AS {side}", f"size AS {side}_size", f"shared AS {side}_shared"
        )

    sources = select_join_side("source").join(pairs.rows, "source")
    paired_sets = lookup_join(
        sources,
        select_join_side("target"),
        ["target"],
        census=pairs.rows,
        spread_by=["source"],
    )
    overlap = size(array_intersect("source_shared", "target_shared")).cast("long")
    is_similar = _is_similar(
        overlap, col("source_size") + col("target_size"), similarity
    )
    return paired_sets.filter(is_similar).select("source", "target")


def _find_cross_component_edges(
    signed_sets: StagedResult,
    components: StagedResult,
    similarity: Fraction,
    tile_shingles: int,
) -> StagedResult | None:
    """Return enough edges to merge all components that are linked to each other, or None if there are none."""
    tiles = _tiles(
        _with_component(signed_sets.rows, components),
        signed_sets.metrics["signatures"],
        similarity,
        tile_shingles,
    )
    if tiles is None:
        return None
    links = stage(
        tiles.applyInArrow(
            lambda tile: _find_spanning_edges(tile, similarity),
            "source long, target long",
        )
    )
    return links if links.count else None


def _tiles(
    sets: DataFrame,
    signatures: int | None,
    similarity: Fraction,
    tile_shingles: int,
    *extra_cols: str,
) -> GroupedData | None:
    """Group sets into tiles of one or two blocks, so that similar sets from different components share a tile."""
    entries = _find_cross_component_signatures(sets, signatures)
    if entries.count == 0:
        return None
    cores, deltas = _as_differences(
        sets.select("doc_id", "component", "size", "shared", *extra_cols), entries
    )
    assignments = _assign_blocks(deltas, tile_shingles)
    block_entries, block_deltas = (
        lookup_join(
            rows,
            assignments.rows.drop("family"),
            ["doc_id"],
            table_rows=assignments.count,
        )
        for rows in (entries.rows, deltas.rows)
    )
    block_pairs = stage(
        _find_candidate_block_pairs(block_entries, entries.count, similarity)
    ).rows
    core_routes = (
        block_pairs.select("block", "host")
        .distinct()
        .join(assignments.rows.select("block", "family").distinct(), "block")
    )
    replicated_cores = lookup_join(
        core_routes, cores.rows, ["family"], table_rows=cores.count
    ).drop("family")
    replicated_sets = tiled_join(
        block_deltas.drop("doc_id", "family"), block_pairs, ["component", "block"]
    )
    tile_rows = replicated_sets.unionByName(replicated_cores, allowMissingColumns=True)
    return tile_rows.withColumn(
        "tile", xxhash64(least("block", "host"), greatest("block", "host"))
    ).groupBy("tile")


def _find_cross_component_signatures(
    sets: DataFrame, signatures: int | None
) -> StagedResult:
    """Return the signature entries that pass the slack filter and span multiple components.

    Each entry includes ``chief``, the component in which the signature occurs most often.
    """
    entries = sets.selectExpr(
        "doc_id",
        "component",
        "size",
        "slack",
        "inline(arrays_zip(signatures, needs)) AS (signature, need)",
    )
    max_slack = expr("if(min(component) < max(component), max(slack), NULL) AS offer")
    slack_bounds = stage(
        entries.groupBy("signature").agg(max_slack).dropna(), signatures
    )
    candidates = stage(
        lookup_join(
            entries, slack_bounds.rows, ["signature"], table_rows=slack_bounds.count
        ).filter("need <= offer")
    )
    dominant_expr = expr(
        "if(count(*) > 1, max(struct(count, xxhash64(component) AS lot, component)), NULL) AS chief"
    )
    dominant_components = (
        candidates.rows.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(dominant_expr)
        .dropna()
    )
    return stage(
        lookup_join(
            candidates.rows,
            dominant_components,
            ["signature"],
            table_rows=slack_bounds.count,
        )
    )


def _as_differences(
    sets: DataFrame, entries: StagedResult
) -> tuple[StagedResult, StagedResult]:
    """Return each large ``family``'s sorted ``core``, and the candidate sets as ``extra`` and ``lacking`` deltas.

    A family consists of the sets with the same highest-count ``chief`` component. These sets are likely to be
    compared with each other and to overlap heavily.
    """
    families = stage(
        entries.rows.groupBy("doc_id").agg(F.max("chief")["component"].alias("family")),
        entries.count,
    )
    samples = top_per_key(
        families.rows, ["family"], [xxhash64("doc_id")], _CORE_VOTERS, "seat"
    )
    sized_samples = samples.withColumn(
        "seat", F.max("seat").over(Window.partitionBy("family"))
    )
    sampled_sets = lookup_join(
        sets,
        sized_samples.filter(col("seat") == _CORE_VOTERS),
        ["doc_id"],
        table_rows=families.count,
    )
    shingle_counts = (
        sampled_sets.select("family", explode("shared").alias("shingle"))
        .groupBy("family", "shingle")
        .count()
    )
    majority_shingles = shingle_counts.filter(2 * col("count") > _CORE_VOTERS)
    cores = stage(
        majority_shingles.groupBy("family").agg(
            sort_array(collect_list("shingle")).alias("core")
        )
    )

    members = lookup_join(sets, families.rows, ["doc_id"], table_rows=families.count)
    with_cores = lookup_join(
        members,
        cores.rows,
        ["family"],
        "left",
        table_rows=cores.count,
        spread_by=["doc_id"],
    )
    extra = coalesce(array_except("shared", "core"), "shared")
    missing = array_except("core", "shared")
    return cores, stage(
        with_cores.withColumns({"extra": extra, "lacking": missing}).drop(
            "shared", "core"
        )
    )


def _assign_blocks(deltas: StagedResult, tile_shingles: int) -> StagedResult:
    """Return the ``family`` and ``block`` of each id. A family's block count depends on the weight of its deltas."""
    weight = f"max(greatest(size(extra) + coalesce(array_size(lacking), 0), size * {_LEAST_WEIGHT}D)) + {_SET_OVERHEAD}"
    sets = deltas.rows.groupBy("doc_id", "family").agg(expr(f"{weight} AS weight"))
    block_counts = sets.groupBy("family").agg(
        ceil(F.sum("weight") / tile_shingles).alias("blocks")
    )
    with_block_counts = lookup_join(
        sets, block_counts, ["family"], table_rows=deltas.count
    )
    block = "xxhash64(family, pmod(xxhash64(doc_id), blocks)) AS block"
    return stage(with_block_counts.selectExpr("doc_id", "family", block), deltas.count)


def _find_candidate_block_pairs(
    entries: DataFrame, count: int, similarity: Fraction
) -> DataFrame:
    """Pair each (``component``, ``block``) with the ``host`` blocks that share a signature within size and slack bounds.

    A signature's dominant component (``chief``) is matched only against other components, which avoids comparing the
    blocks of one large group with each other.
    """
    bounds = expr(
        "struct(max(slack) AS slack, min(need) AS need, min(size) AS smallest, max(size) AS largest)"
    )
    flagged = entries.withColumn("is_chief", expr("component = chief.component"))
    probe_bounds = stage(
        flagged.groupBy("signature", "is_chief", "component", "block").agg(
            bounds.alias("guest")
        ),
        count,
    )
    host_entries = flagged.withColumn(
        "is_chief", explode(expr("if(is_chief, array(false), array(false, true))"))
    )
    host_bounds = host_entries.groupBy(
        "signature", "is_chief", col("block").alias("host")
    ).agg(bounds.alias("hosted"))

    def is_compatible(left: Column, right: Column) -> Column:
        passes_size_filter = (
            left["largest"] * similarity.denominator
            >= right["smallest"] * similarity.numerator
        )
        return passes_size_filter & (left["slack"] >= right["need"])

    joined = tiled_join(probe_bounds.rows, host_bounds, ["signature", "is_chief"])
    compatible_pairs = joined.filter(
        is_compatible(col("guest"), col("hosted"))
        & is_compatible(col("hosted"), col("guest"))
    )
    return compatible_pairs.select("component", "block", "host").distinct()


def _unpack_tile(tile: pa.Table) -> pa.Table:
    """Decode the tile's sets, rebuilding each ``shared`` shingle list from its core and delta."""
    is_core = np.asarray(tile["core"].is_valid())
    sets = tile.filter(~is_core)
    cores = tile.filter(is_core)
    (extra, extra_counts), (missing, missing_counts) = from_list_array(
        sets["extra"]
    ), from_list_array(sets["lacking"])
    blocks = sets["block"].to_numpy()
    missing_rows = counts_to_row_indices(missing_counts)
    shingle_chunks = [extra]
    row_chunks = [counts_to_row_indices(extra_counts)]
    for block, core_list in zip(cores["block"].to_pylist(), cores["core"], strict=True):
        core = core_list.values.to_numpy()
        members = np.flatnonzero(blocks == block)
        in_block = blocks[missing_rows] == block
        has_shingle = np.ones((len(members), len(core)), bool)
        has_shingle[
            np.searchsorted(members, missing_rows[in_block]),
            np.searchsorted(core, missing[in_block]),
        ] = False
        shingle_chunks.append(np.broadcast_to(core, has_shingle.shape)[has_shingle])
        row_chunks.append(np.repeat(members, has_shingle.sum(axis=1)))
    row_indices = np.concatenate(row_chunks)
    shingles_by_row = np.concatenate(shingle_chunks)[
        np.argsort(row_indices, kind="stable")
    ]
    return sets.append_column(
        "shared",
        to_list_array(shingles_by_row, np.bincount(row_indices, minlength=len(sets))),
    )


def _find_spanning_edges(tile: pa.Table, similarity: Fraction) -> pa.Table:
    """Return edges that merge the tile's linked components.

    An inverted index is used to count each set's overlap with the sets of all components with a lower id.
    """
    tile = _unpack_tile(tile).sort_by("component")
    components = tile["component"].to_numpy()
    sizes = tile["size"].to_numpy()
    shingles, counts = from_list_array(tile["shared"])
    order = np.argsort(shingles, kind="stable")
    postings = counts_to_row_indices(counts)[order]

    def find_run_starts(is_run_start: np.ndarray) -> np.ndarray:
        starts = np.empty_like(order)
        starts[order] = np.maximum.accumulate(np.arange(len(order)) * is_run_start)
        return starts

    is_new_shingle = differs_from_previous(shingles[order])
    posting_starts = find_run_starts(is_new_shingle)
    lower_counts = (
        find_run_starts(is_new_shingle | differs_from_previous(components[postings]))
        - posting_starts
    )

    links = []
    labels = components.copy()
    min_size = sizes.min()
    for row, (start, end) in enumerate(pairwise(counts_to_offsets(counts))):
        if _is_similar(
            np.count_nonzero(lower_counts[start:end]), min_size + sizes[row], similarity
        ):
            overlaps = np.bincount(
                postings[
                    concat_ranges(posting_starts[start:end], lower_counts[start:end])
                ],
                minlength=len(sizes),
            )
            for other_label in np.setdiff1d(
                labels[_is_similar(overlaps, sizes + sizes[row], similarity)],
                labels[row],
            ):
                links.append((labels[row], other_label))
                labels[labels == other_label] = labels[row]
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, 2).T), ["source", "target"]
    )


def _count_similar_sets(tile: pa.Table, similarity: Fraction) -> pa.Table:
    """For each set, sum the ``copies`` of the similar sets in its ``host`` block."""
    tile = _unpack_tile(tile)
    components, sizes, copies, blocks, hosts = (
        tile[name].to_numpy()
        for name in ("component", "size", "copies", "block", "host")
    )
    is_candidate = (
        (hosts[:, None] == blocks)
        & (blocks[:, None] == hosts)
        & (components[:, None] != components)
    )
    is_similar = _is_similar(
        _compute_intersection_sizes(*from_list_array(tile["shared"])),
        sizes[:, None] + sizes,
        similarity,
    )
    return pa.table(
        {"component": components, "n_links": (is_candidate & is_similar) @ copies}
    )


def _compute_intersection_sizes(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes for a tile's sets by multiplying column slices of their incidence matrix."""
    order = np.argsort(shingles)
    is_run_start = differs_from_previous(shingles[order])
    is_repeated = ~(is_run_start & np.roll(is_run_start, -1))
    rows = counts_to_row_indices(counts)[order[is_repeated]]
    columns = np.cumsum(is_run_start[is_repeated]) - 1
    starts = np.flatnonzero(differs_from_previous(columns // _SHINGLES_PER_PRODUCT))
    overlaps = np.zeros((len(counts), len(counts)), np.int64)
    for start, end in pairwise([*starts, len(columns)]):
        incidence = np.zeros(
            (len(counts), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _is_similar[T: (Column, np.ndarray)](
    overlap: T, size_sum: T, similarity: Fraction
) -> T:
    return (
        overlap * (similarity.denominator + similarity.numerator)
        >= size_sum * similarity.numerator
    )


def _find_connected_components(links: DataFrame, max_links: int) -> StagedResult:
    """Map each linked ``doc_id`` to its ``component``, labelled with the smallest id in that component."""
    edges = stage(symmetrize_edges(links.toDF("source", "target")), 2 * max_links)
    members = connected_components(edges.rows)
    min_ids = members.groupBy("component").agg(F.min("node").alias("smallest"))
    labelled = lookup_join(members, min_ids, ["component"], table_rows=edges.count)
    return stage(
        labelled.selectExpr("node AS doc_id", "smallest AS component"), edges.count
    )


def _with_component(rows: DataFrame, components: StagedResult) -> DataFrame:
    joined = lookup_join(
        rows, components.rows, ["doc_id"], "left", table_rows=components.count
    )
    return joined.withColumn("component", coalesce("component", "doc_id"))
