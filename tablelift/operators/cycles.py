"""Cycle detection in directed graphs using strongly connected components (SCCs).

In a typical graph of short chains, the transitive closure is a small multiple of the edge count and
reveals all cycles within a few iterations. A hub or a very large SCC would make it quadratic. That
case is detected from counts before the pairs are materialized. The graph is then split by label
propagation, which is linear in the edge count, until the closure of the remainder is cheap.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelift.operators.joins import join_on_keys, semi_join
from tablelift.operators.mutations import union_all
from tablelift.operators.reachability import (
    PATHS_PER_EDGE,
    reverse_edges,
    simplify_edges,
    transitive_closure,
)
from tablelift.workspace import IterationCheckpoints


def find_cycles(edges: DataFrame, *, paths_per_link: int = PATHS_PER_EDGE) -> DataFrame:
    """Return one row per `node` that lies on a cycle of `source` to `target` edges.

    `circle_id` is the smallest node in its SCC, and `circle_size` is the SCC's node count (1 for a
    node with only a self-loop). `paths_per_link` sets the work limit for each transitive closure
    iteration; it selects between two exact algorithms and never changes the result.
    """
    # Nodes in the same SCC share a label. Self-loops get a null label, so a larger SCC overrides it.
    cycle_nodes = [
        edges.filter("source = target").selectExpr("source AS node", "NULL AS label")
    ]
    remaining_edges = simplify_edges(edges)
    checkpoints = IterationCheckpoints(edges.sparkSession)
    for attempt in count():
        remaining_edges, num_edges = checkpoints.advance_with(
            _trim_dangling_edges(remaining_edges), F.count("*")
        )
        closure = transitive_closure(
            remaining_edges, work_limit=num_edges * paths_per_link
        )
        if closure is not None:
            cycle_nodes.append(_label_mutually_reachable(closure))
            break
        labels = _propagate_min_labels(remaining_edges, attempt)
        cycle_nodes.append(_find_confirmed_cycle_nodes(labels))
        remaining_edges = _filter_same_label_edges(
            remaining_edges, labels.filter("ahead <> behind")
        )

    labelled_nodes = (
        union_all(cycle_nodes)
        .groupBy("node")
        .agg(F.coalesce(F.max("label"), F.col("node")).alias("label"))
    )
    components = labelled_nodes.groupBy("label").agg(
        F.min("node").alias("circle_id"), F.count("*").alias("circle_size")
    )
    return join_on_keys(labelled_nodes, components, ["label"]).drop("label")


def _trim_dangling_edges(edges: DataFrame) -> DataFrame:
    """Drop edges that lack a predecessor or a successor, since they cannot be on a cycle."""
    reversed_edges = reverse_edges(edges)
    return semi_join(
        semi_join(edges, reversed_edges, ["source"]), reversed_edges, ["target"]
    )


def _label_mutually_reachable(closure: DataFrame) -> DataFrame:
    mutual_pairs = closure.join(
        reverse_edges(closure), ["source", "target"], "left_semi"
    )
    return mutual_pairs.groupBy(F.col("source").alias("node")).agg(
        F.min(F.least("source", "target")).alias("label")
    )


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its minimum descendant (`ahead`) and ancestor (`behind`), or itself.

    All nodes in an SCC share both labels, and when the two are equal they identify the SCC. Nodes
    are compared by a hash of their id, so chains split at random points regardless of numbering.
    Each node also looks up its label's label (pointer jumping), which speeds up long chains.
    """
    neighbours = edges.selectExpr(
        "true AS forward", "source AS node", "target AS asked"
    ).union(edges.selectExpr("false AS forward", "target AS node", "source AS asked"))
    labels = (
        edges.selectExpr("explode(array(source, target)) AS node")
        .distinct()
        .selectExpr("explode(array(true, false)) AS forward", "node", "node AS label")
    )
    changed = True
    checkpoints = IterationCheckpoints(edges.sparkSession)
    while changed:
        label_requests = neighbours.union(labels.select("forward", "node", "label"))
        label_lookup = labels.selectExpr("forward", "node AS asked", "label")
        candidate_labels = join_on_keys(
            label_requests, label_lookup, ["forward", "asked"]
        ).drop("asked")
        current_labels = labels.selectExpr(
            "forward", "node", "label", "label AS previous"
        )
        labels, changed = checkpoints.advance_with(
            current_labels.unionByName(candidate_labels, allowMissingColumns=True)
            .groupBy("forward", "node")
            .agg(
                F.min_by("label", F.xxhash64(F.lit(seed), "label")).alias("label"),
                F.max("previous").alias("previous"),
            ),
            F.count_if(F.col("label") != F.col("previous")),
        )
    return labels.groupBy("node").agg(
        F.max(F.when(F.col("forward"), F.col("label"))).alias("ahead"),
        F.max(F.when(~F.col("forward"), F.col("label"))).alias("behind"),
    )


def _find_confirmed_cycle_nodes(labels: DataFrame) -> DataFrame:
    """Return nodes that are mutually reachable with their label node, plus those label nodes."""
    cycle_nodes = labels.filter("ahead = behind AND ahead <> node")
    return cycle_nodes.selectExpr(
        "explode(array(node, ahead)) AS node", "ahead AS label"
    )


def _filter_same_label_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    labelled_edges = join_on_keys(
        edges, labels.withColumnRenamed("node", "source"), ["source"]
    )
    target_labels = labels.withColumnRenamed("node", "target")
    same_label_edges = join_on_keys(
        labelled_edges, target_labels, ["target", "ahead", "behind"], "left_semi"
    )
    return same_label_edges.select("source", "target")
