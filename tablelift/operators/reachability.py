"""Shortest paths in a directed graph, such as groups that imply other groups.

Edges have `source` and `target` columns; paths also have `hops`. Duplicate edges, self-loops and
cycles are allowed, and there is no depth limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelift.functions.literals import create_literal_df
from tablelift.operators.joins import join_on_keys, semi_join
from tablelift.operators.mutations import union_all
from tablelift.workspace import (
    IterationCheckpoints,
    run_concurrently,
    materialize,
    materialize_with_aggregates,
)

# Maximum candidate paths per edge in one path-doubling iteration when a fallback is available.
PATHS_PER_EDGE = 64

# Number of joins a breadth-first search runs between materializations of its state.
_JOINS_PER_PASS = 4
# Most searches finish by this depth. Only deeper ones incur the cost of building shortcuts.
_SHALLOW_DEPTH = 16


@dataclass(frozen=True)
class _SearchState:
    """All shortest paths of up to `depth` hops. `finished` is true if none reaches that depth."""

    paths: DataFrame
    depth: int
    finished: bool = False

    def deepened(self, candidates: Sequence[DataFrame], depth: int) -> _SearchState:
        """Merge in candidate shortest paths of up to `depth` hops, materializing only new pairs."""
        shortest = _keep_shortest_paths(union_all([self.paths, *candidates]))
        new_paths, max_hops = materialize_with_aggregates(
            shortest.filter(F.col("hops") > self.depth), F.max("hops")
        )
        return _SearchState(
            self.paths.unionByName(new_paths), depth, finished=max_hops != depth
        )

    @property
    def frontier(self) -> DataFrame:
        return self.paths.filter(F.col("hops") == self.depth)

    def doubled(self) -> _SearchState:
        """Double the search depth.

        A shortest path of n to 2n hops is one of exactly n hops followed by one of at most n.
        """
        candidates = _extend_paths(self.frontier, self.paths).filter("source <> target")
        return self.deepened([candidates], 2 * self.depth)

    def cost_of_doubling(self) -> float:
        """Compute the size of the join in `doubled` from per-node counts, without running it."""
        endpoints = self.frontier.selectExpr(
            "target AS via", "1D AS arriving", "0D AS leaving"
        ).union(
            self.paths.selectExpr("source AS via", "0D AS arriving", "1D AS leaving")
        )
        pair_counts = endpoints.groupBy("via").agg(
            (F.sum("arriving") * F.sum("leaving")).alias("pairs")
        )
        return pair_counts.agg(F.sum("pairs")).first()[0] or 0.0


def transitive_closure(
    edges: DataFrame, *, work_limit: int | None = None
) -> DataFrame | None:
    """Return every pair of distinct nodes connected by a path, with the minimum hop count.

    Each iteration doubles the path length covered. Callers with a fallback can set `work_limit`.
    If an iteration would generate more candidate paths than that, the result is None, never a
    partial closure.
    """
    return _compute_closure(materialize(simplify_edges(edges)), work_limit)


def find_shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the shortest paths from each `source` in `start_nodes`, including zero-hop paths.

    Uses breadth-first search, so the full closure is never required. In deep graphs the search
    follows shortcut paths, whose length doubles each iteration while they remain cheap to compute.
    """
    return _breadth_first_search(
        edges, start_nodes.selectExpr("source", "source AS target")
    )


def find_reachable_nodes(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each `target` reachable from `start_nodes` (inclusive), using one multi-source search."""
    return _breadth_first_search(
        edges, start_nodes.selectExpr("0L AS source", "source AS target")
    ).select("target")


def find_longest_paths(edges: DataFrame) -> DataFrame:
    """Return the `hops` of the longest path from each `source`. The graph must be acyclic.

    Each iteration doubles the length of the active paths. Finished paths keep only their length.
    """
    paths = _edges_to_paths(edges)
    checkpoints = IterationCheckpoints(edges.sparkSession)
    n_active = None
    while n_active != 0:
        next_paths = paths.selectExpr(
            "source AS target", "target AS beyond", "hops AS more"
        )
        extended = join_on_keys(
            paths.filter("target IS NOT NULL"), next_paths, ["target"], "left"
        )
        extended = extended.selectExpr("source", "beyond", "hops + coalesce(more, 0)")
        grouped = (
            paths.filter("target IS NULL").union(extended).groupBy("source", "target")
        )
        paths, n_active = checkpoints.advance_with(
            grouped.agg(F.max("hops").alias("hops")), F.count("target")
        )
    return paths.drop("target")


def find_newly_connected_pairs(
    edges: DataFrame, hub: int, new_targets: Sequence[int], *, paths_per_link: int = 16
) -> DataFrame:
    """Return the node pairs that become connected by adding edges from `hub` to `new_targets`.

    Candidate pairs are built from the paths to and from these nodes, then pairs that are already
    connected are removed. Both steps use the transitive closure if no iteration of it generates
    more than `paths_per_link` paths per edge. Otherwise they fall back to breadth-first search,
    which gives the same result.
    """
    spark = edges.sparkSession
    nodes = sorted({hub, *new_targets})
    edges, n_edges = materialize_with_aggregates(simplify_edges(edges), F.count("*"))
    start_nodes = create_literal_df(
        spark, [{"source": node} for node in nodes], "source bigint"
    )
    closure = _compute_closure(edges, n_edges * paths_per_link)
    if closure is not None:
        zero_hop_paths = start_nodes.selectExpr(
            "source", "source AS target", "0 AS hops"
        )
        path_dfs = (
            df.filter(F.col("source").isin(nodes))
            for df in (closure, reverse_edges(closure))
        )
        candidates = _build_candidate_pairs(
            *map(zero_hop_paths.unionByName, path_dfs), hub, nodes
        )
        return candidates.join(closure, ["source", "target"], "left_anti")

    path_dfs = run_concurrently(
        spark,
        lambda df: find_shortest_paths(df, start_nodes),
        [edges, reverse_edges(edges)],
    )
    candidates, (n_sources, n_targets) = materialize_with_aggregates(
        _build_candidate_pairs(*path_dfs, hub, nodes),
        F.approx_count_distinct("source"),
        F.approx_count_distinct("target"),
    )
    if n_sources <= n_targets:
        return _filter_unconnected_pairs(candidates, edges)
    return reverse_edges(
        _filter_unconnected_pairs(reverse_edges(candidates), reverse_edges(edges))
    )


def _build_candidate_pairs(
    forward_paths: DataFrame,
    backward_paths: DataFrame,
    hub: int,
    new_targets: list[int],
) -> DataFrame:
    """Pair nodes that reach the hub but not a new target with nodes that target reaches but the hub does not.

    `forward_paths` holds the paths from the hub and the new targets. `backward_paths` holds the
    paths to them, reversed.
    """
    starts_at_hub = F.col("source") == hub
    outbound = forward_paths.filter(~starts_at_hub).join(
        forward_paths.filter(starts_at_hub), "target", "left_anti"
    )
    new_target = F.explode(F.lit(new_targets))
    inbound = backward_paths.filter(starts_at_hub).select(
        "target", new_target, F.col("hops") + 1
    )
    inbound = inbound.toDF("source", "target", "hops")
    inbound = inbound.join(
        reverse_edges(backward_paths), ["source", "target"], "left_anti"
    )
    return _keep_shortest_paths(
        _extend_paths(inbound, outbound).filter("source <> target")
    )


def _filter_unconnected_pairs(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the pairs with no connecting path, searching only edges that lead to some target."""
    upstream_nodes = find_reachable_nodes(
        reverse_edges(edges), pairs.selectExpr("target AS source").distinct()
    )
    pruned_edges = materialize(semi_join(edges, upstream_nodes, ["target"]))
    paths = find_shortest_paths(
        pruned_edges,
        semi_join(pairs.select("source").distinct(), pruned_edges, ["source"]),
    )
    return pairs.join(paths, ["source", "target"], "left_anti")


def _compute_closure(edges: DataFrame, work_limit: int | None) -> DataFrame | None:
    state = _SearchState(_edges_to_paths(edges), depth=1)
    while not state.finished:
        if work_limit is not None and state.cost_of_doubling() > work_limit:
            return None
        state = state.doubled()
    return state.paths


def _breadth_first_search(edges: DataFrame, initial_paths: DataFrame) -> DataFrame:
    shortcuts = _SearchState(_edges_to_paths(edges), depth=1)
    state = _SearchState(initial_paths.withColumn("hops", F.lit(0)), depth=0)
    can_double = True
    while not state.finished:
        if can_double and state.depth >= _SHALLOW_DEPTH:
            can_double = shortcuts.cost_of_doubling() <= PATHS_PER_EDGE * edges.count()
            shortcuts = shortcuts.doubled() if can_double else shortcuts
        path_dfs, depth = [state.paths], state.depth
        for _ in range(_JOINS_PER_PASS):
            frontier = path_dfs[-1].filter(F.col("hops") == depth)
            path_dfs.append(
                _keep_shortest_paths(_extend_paths(frontier, shortcuts.paths))
            )
            depth += shortcuts.depth
        state = state.deepened(path_dfs[1:], depth)
    return state.paths


def simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove duplicate edges and self-loops."""
    return edges.filter("source <> target").select("source", "target").distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the `source` and `target` of edges or paths."""
    return edges.withColumns({"source": F.col("target"), "target": F.col("source")})


def _edges_to_paths(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("source", "target", "1 AS hops")


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("source", "target").agg(F.min("hops").alias("hops"))


def _extend_paths(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Concatenate paths with an inner join, the only type where Spark handles skew on both sides."""
    prefixes = paths.selectExpr("source", "target AS via", "hops")
    suffixes = next_paths.selectExpr("source AS via", "target", "hops AS more")
    return join_on_keys(prefixes, suffixes, ["via"]).selectExpr(
        "source", "target", "hops + more AS hops"
    )
