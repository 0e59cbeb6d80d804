"""Candidate pair generation for documents that share a MinHash LSH band key.

Bucket members are rows of `bucket`, `id` and the document's currently known `component`. Large
buckets are split into blocks, which are compared in tiles of at most two blocks. Blocks within
the bucket's largest component are never paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelift.llm.arrays import (
    bounded_slices,
    byte_lengths,
    row_indices,
    positions_in_runs,
    concat_ranges,
    unpack_rows,
)
from tablelift.llm.frames import filter_by_ids
from tablelift.llm.odd_sketches import SketchConfig, hamming_distances
from tablelift.llm.tasks import SLICE_BYTES, map_batches, map_groups, sanitize_text
from tablelift.operators.joins import join_on_keys

# Columns used in place of the full shingle set until a candidate pair is verified.
SKETCH_COLUMNS = ("n_shingles", "sketch", "parity")

_PAIR_BATCH_SIZE = 1 << 16
_ROUNDING_TOLERANCE = 1e-6


def find_colliding_buckets(shingle_sets: DataFrame) -> DataFrame:
    """Return members of buckets with multiple shingle sets, each as its own initial component."""
    members = shingle_sets.select("id", F.explode("bands").alias("bucket"))
    collisions = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("outsiders"))
        .filter("outsiders > 1")
    )
    return join_on_keys(members, collisions, ["bucket"]).withColumns(
        {
            "component": F.col("id"),
            "waiting": F.lit(True),
            "is_insider": F.lit(False),
            "insiders": F.lit(0),
        }
    )


def find_unresolved_buckets(
    members: DataFrame, components: DataFrame, pending: DataFrame | None
) -> DataFrame:
    """Return members of buckets that span multiple components and have a pending member.

    `pending` lists the documents with unverified candidates; `None` marks all members as pending.
    `is_insider` flags the members of a bucket's largest component.
    """
    members = members.select("bucket", "id").join(components, "id", "left")
    members = members.withColumn("component", F.coalesce("component", "id"))
    if pending is None:
        members = members.withColumn("waiting", F.lit(True))
    else:
        members = members.join(
            pending.select("id", F.lit(True).alias("waiting")), "id", "left"
        )
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("size"), F.bool_or("waiting").alias("waiting")
    )
    largest = F.max(F.struct("size", "component"))
    bucket_stats = component_stats.groupBy("bucket").agg(
        largest["component"].alias("largest"),
        largest["size"].alias("insiders"),
        (F.sum("size") - largest["size"]).alias("outsiders"),
        F.bool_or("waiting").alias("is_awaited"),
    )
    members = join_on_keys(
        members, bucket_stats.filter("outsiders > 0 AND is_awaited"), ["bucket"]
    )
    members = members.withColumn("is_insider", F.col("component") == F.col("largest"))
    return members.fillna({"waiting": False}).drop("largest", "is_awaited")


def prune_skewed_buckets(
    members: DataFrame, texts: DataFrame, sketching: SketchConfig, skew_threshold: int
) -> DataFrame:
    """Remove documents from skewed buckets if they cannot match any other in a skewed bucket.

    Boilerplate shared by many documents fills some buckets with dissimilar documents. Pairwise
    comparison would be quadratic. Counting shingles is linear, and shows that most of these
    documents have too many unique shingles to reach the similarity threshold with any other.
    """
    skewed_members = members.filter(F.col("outsiders") > skew_threshold)
    skewed_docs = filter_by_ids(texts, skewed_members)
    skewed_docs = skewed_docs.withColumns(
        {"owner": F.xxhash64("id", "text"), "text": sanitize_text("text")}
    )
    schema = "shingle long, owner long, share double"
    shingle_stats = map_batches(
        partial(_emit_shingle_weights, sketching), skewed_docs, schema
    ).groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        F.count("*").alias("n"), *[F.max(c).alias(c) for c in ("owner", "share")]
    )
    unique_fractions = (
        shingle_stats.filter("n = 1")
        .groupBy("owner")
        .agg(F.sum("share").alias("share"))
    )
    unmatchable_docs = unique_fractions.filter(
        F.col("share") > 1 - sketching.threshold + _ROUNDING_TOLERANCE
    )
    candidate_docs = skewed_docs.join(unmatchable_docs, "owner", "left_anti")
    retained_members = skewed_members.join(candidate_docs, "id", "left_semi")
    return members.filter(F.col("outsiders") <= skew_threshold).unionByName(
        retained_members
    )


def tile_rows(
    members: DataFrame, outlines: DataFrame, block_rows: int, across_blocks: bool
) -> DataFrame:
    """Join members to their sketches and emit one row per tile (block pair) they belong to."""

    def count_blocks(size_col: str) -> Column:
        return F.ceil(F.col(size_col) / block_rows)

    row_hash = F.xxhash64("id", "bucket")
    n_outer = count_blocks("outsiders")
    n_inner = count_blocks("insiders")
    block_id = F.when(
        F.col("is_insider"), n_outer + F.pmod(row_hash, n_inner)
    ).otherwise(F.pmod(row_hash, n_outer))
    # A two-block tile also covers the pairs within each block, so no self-pairing is needed.
    block_limit = F.when(F.col("is_insider"), n_outer).otherwise(n_outer + n_inner)
    other_blocks = F.array_remove(
        F.sequence(F.lit(0).cast("long"), block_limit - 1), F.col("block")
    )
    is_cross_block = F.lit(across_blocks) & (n_outer + n_inner > 1)
    paired_blocks = F.when(is_cross_block, other_blocks).otherwise(F.array("block"))
    assigned_df = members.join(outlines, "id").withColumn("block", block_id)
    tile_id = F.xxhash64(
        "bucket", F.least("block", "other"), F.greatest("block", "other")
    )
    return assigned_df.withColumn("other", F.explode(paired_blocks)).select(
        tile_id.alias("tile"), "id", "component", "waiting", *SKETCH_COLUMNS
    )


def find_nearest_candidates(
    tiles: DataFrame, sketching: SketchConfig, top_k: int
) -> DataFrame:
    """Return up to `top_k + 1` candidates per pending document, ranked by sketch distance."""
    generate_pairs = partial(_generate_candidates, sketching, top_k + 1)
    schema = "id long, partner long, distance int, size long"
    pairs = map_groups(generate_pairs, tiles, "tile", "id", schema)
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "partner"))
    return pairs.distinct().withColumn("rank", rank).filter(F.col("rank") <= top_k + 1)


def _generate_candidates(
    sketching: SketchConfig, limit: int, tiles: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs by comparing each pending row's sketch to earlier rows in its tile."""
    ids, components, sizes = (
        tiles[name].to_numpy() for name in ("id", "component", "n_shingles")
    )
    sketches, parities = (
        unpack_rows(tiles[name], np.uint64) for name in ("sketch", "parity")
    )
    pair_counts = positions_in_runs(tiles["tile"].to_numpy()) * np.asarray(
        tiles["waiting"]
    )
    for chunk in bounded_slices(pair_counts, _PAIR_BATCH_SIZE):
        rows = np.arange(chunk.start, chunk.stop)
        left = np.repeat(rows, pair_counts[chunk])
        right = concat_ranges(rows - pair_counts[chunk], pair_counts[chunk])
        size_ratio = np.minimum(sizes[left], sizes[right]) / np.maximum(
            sizes[left], sizes[right]
        )
        is_eligible = (components[left] != components[right]) & (
            size_ratio >= sketching.threshold
        )
        left = left[is_eligible]
        right = right[is_eligible]
        distance = hamming_distances(
            sketches.take(left, axis=0), sketches.take(right, axis=0)
        )
        matches = np.flatnonzero(distance <= sketching.max_distance)
        min_difference = hamming_distances(
            parities[left[matches]], parities[right[matches]]
        )
        matches = matches[
            min_difference
            <= sketching.max_difference(sizes[left[matches]] + sizes[right[matches]])
        ]
        matches = matches[np.lexsort((distance[matches], left[matches]))]
        matches = matches[positions_in_runs(left[matches]) < limit]
        columns = (
            ids[left[matches]],
            ids[right[matches]],
            distance[matches],
            sizes[left[matches]],
        )
        yield pa.record_batch(
            list(columns), names=["id", "partner", "distance", "size"]
        )


def _emit_shingle_weights(
    sketching: SketchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's distinct shingles, weighted 1 / document set size, or 0 if shared."""
    for batch in batches:
        for chunk in bounded_slices(byte_lengths(batch["text"]), SLICE_BYTES):
            shingle_sets = sketching.shingle_sets(batch["text"][chunk])
            sizes = np.fromiter(map(len, shingle_sets), np.int64, len(shingle_sets))
            shingles, first_idx, counts = np.unique(
                np.concatenate(shingle_sets), True, return_counts=True
            )
            row_idx = row_indices(sizes)[first_idx]
            owners = batch["owner"][chunk].take(row_idx)
            weights = (counts == 1) / sizes[row_idx]
            yield pa.record_batch(
                {"shingle": shingles.view("i8"), "owner": owners, "share": weights}
            )
