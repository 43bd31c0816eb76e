"""Shortest paths over directed (source, target) edges.

Each iteration self-joins the paths found so far, doubling the distance covered. A graph of depth d takes
about log2(d) iterations, even if it has cycles. Every iteration is materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartloom.operators.frames import exprs
from chartloom.operators.joins import lookup
from chartloom.runtime.scratch import materialize


def _extend_paths(paths_df: DataFrame, suffixes_df: DataFrame) -> DataFrame:
    """Extend each path with every path in `suffixes_df` that starts at its target."""
    prefixes_df = paths_df.selectExpr(
        "source AS origin", "target AS source", "hops AS head_hops"
    )
    passthrough_cols = [
        column for column in suffixes_df.columns if column not in ("source", "hops")
    ]
    joined_df = lookup(prefixes_df, suffixes_df, ["source"], "inner")
    extended_df = joined_df.selectExpr(
        "origin AS source", "head_hops + hops AS hops", *passthrough_cols
    )
    return extended_df.where("source <> target")


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return (source, target, hops) for the shortest path between every connected pair of distinct nodes."""
    paths_df = materialize(
        edges_df.where("source <> target").distinct().selectExpr("*", "1 AS hops"),
        "paths",
    )
    max_hops = 1
    # Any shortest path longer than `max_hops` starts with a shortest path of exactly that length.
    while not (frontier_df := paths_df.where(f"hops = {max_hops}")).isEmpty():
        candidates_df = paths_df.unionByName(_extend_paths(frontier_df, paths_df))
        paths_df = materialize(
            candidates_df.groupBy("source", "target").agg(*exprs("min(hops) AS hops")),
            "paths",
        )
        max_hops *= 2
    return paths_df


def nearest_targets(edges_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return (node, target, hops) for each node's nearest target, breaking ties by the lowest target.

    `targets_df` must have distinct values in its `node` column. Targets and nodes that cannot reach one are
    omitted. Each node keeps only its result or, until it has one, the endpoints of its longest walks, so a
    long chain never expands into its full transitive closure.
    """
    target_flags_df = targets_df.selectExpr("node AS target", "true AS arrived")
    non_target_edges_df = lookup(
        edges_df, targets_df.selectExpr("node AS source"), ["source"], "left_anti"
    )
    flagged_edges_df = lookup(
        non_target_edges_df.where("source <> target").distinct(),
        target_flags_df,
        ["target"],
    )
    walks_df = materialize(
        _prune_finished_walks(
            flagged_edges_df.selectExpr("source", "target", "1 AS hops", "arrived")
        ),
        "walks",
    )
    max_hops = 1
    # Distances are contiguous, so once an iteration resolves no new node, no later iteration can.
    while not walks_df.where(f"arrived AND hops > {max_hops // 2}").isEmpty():
        extended_df = _extend_paths(
            walks_df.where("arrived IS NULL"), walks_df
        ).distinct()
        walks_df = materialize(
            walks_df.where("arrived").unionByName(_prune_finished_walks(extended_df)),
            "walks",
        )
        max_hops *= 2
    return walks_df.where("arrived").selectExpr("source AS node", "target", "hops")


def _prune_finished_walks(walks_df: DataFrame) -> DataFrame:
    """Keep only the best walk for sources that have reached a target, and all walks for other sources."""
    best_df = (
        walks_df.where("arrived")
        .groupBy("source")
        .agg(*exprs("min(struct(hops, target)) AS best"))
    )
    joined_df = walks_df.join(best_df, "source", "left")
    return joined_df.where("best IS NULL OR best = struct(hops, target)").drop("best")
