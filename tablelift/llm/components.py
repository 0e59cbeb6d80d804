"""Connected components of an edge list, each labeled with its minimum node id."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelift.llm.tasks import map_batches
from tablelift.operators.joins import join_on_keys
from tablelift.workspace import IterationCheckpoints

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `id` and `component` for every connected node except each component's minimum.

    `edges` has two integer columns. Duplicates, self-loops and edges with a null end are ignored.

    Each task contracts its edges into star graphs. While stars from different tasks overlap, edges
    are relinked toward their endpoints' minimum neighbors, which halves long paths. High-degree
    nodes only pass through aggregations and joins that Spark can split, so no task has to hold a
    whole component.
    """
    spark = edges.sparkSession
    with IterationCheckpoints(spark) as edge_checkpoints:
        star_checkpoints = IterationCheckpoints(spark)
        while True:
            edges, edge_count = edge_checkpoints.advance_with(
                _orient_edges(edges), F.count("*")
            )
            coalesced_edges = edges.coalesce(edge_count // edges_per_task + 1)
            contract = partial(_contract_partition, edges_per_task)
            stars = star_checkpoints.advance(
                map_batches(contract, coalesced_edges, "id long, component long")
            )
            if _are_stars_disjoint(stars):
                return stars
            edges = _relink_to_min_neighbours(stars)


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. `roots` maps every item to the minimum of its set."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = [F.col(name).cast("long") for name in edges.columns]
    valid_edges = edges.filter(endpoints[0] != endpoints[1])
    return valid_edges.select(
        F.greatest(*endpoints).alias("id"), F.least(*endpoints).alias("component")
    )


def _contract_partition(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _contract_to_stars(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    ids, endpoint_idx = np.unique(np.concatenate(edges.columns), return_inverse=True)
    roots = np.arange(len(ids))
    union_pairs(roots, *endpoint_idx.reshape(2, -1))
    is_leaf = ids != ids[roots]
    return pa.record_batch({"id": ids[is_leaf], "component": ids[roots][is_leaf]})


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Check that every leaf belongs to exactly one star and is not the center of another."""
    nodes = stars.select(
        F.posexplode(F.array("component", "id")).alias("is_leaf", "node")
    )
    node_stats = nodes.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("uses")
    )
    return not node_stats.filter("is_leaf = 1 AND uses > 1").count()


def _relink_to_min_neighbours(stars: DataFrame) -> DataFrame:
    """Link each node to its grandparent and move its other edges to both endpoints' parents."""
    parents = stars.groupBy("id").agg(F.min("component").alias("parent"))
    edges = join_on_keys(stars, parents, ["id"])
    edges = join_on_keys(
        edges, parents.toDF("component", "far_parent"), ["component"], "left"
    )
    src = F.when(F.col("component") == F.col("parent"), F.col("id")).otherwise(
        F.col("parent")
    )
    dst = F.coalesce("far_parent", "component")
    return _orient_edges(edges.select(src.alias("near"), dst.alias("far"))).distinct()
