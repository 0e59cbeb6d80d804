"""Near-duplicate detection with MinHash LSH, odd sketch filtering and exact Jaccard verification.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by LSH band and
compared in passes. In each pass, a document selects only its top-k nearest candidates outside its
own component. These pairs are verified and their components merged. Documents that had more than k
candidates are retried with a larger k, until none remain. A large cluster of near duplicates thus
costs about one verification per member, yet every candidate pair that spans two final components
is checked.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelift.llm.band_buckets import (
    SKETCH_COLUMNS,
    find_nearest_candidates,
    find_unresolved_buckets,
    find_colliding_buckets,
    tile_rows,
    prune_skewed_buckets,
)
from tablelift.llm.components import connected_components
from tablelift.llm.frames import broadcast_if_small, with_struct_fields, filter_by_ids
from tablelift.llm.odd_sketches import SIGNATURE_SCHEMA, SketchConfig
from tablelift.llm.tasks import map_groups, map_texts, sanitize_text, text_slices
from tablelift.operators.joins import join_on_keys
from tablelift.workspace import (
    IterationCheckpoints,
    materialize,
    materialize_with_aggregates,
)

_CELLS_PER_CORE = 8


@dataclass(frozen=True)
class TaskSizes:
    """Tuning parameters for partitioning the work. They do not affect the result."""

    block_rows: int = 256
    crowd_rows: int = 512
    quota_growth: int = 64
    cell_shingles: int = 2_000_000
    cell_pairs: int = 100_000


def group_near_duplicates(
    documents: DataFrame,
    sketching: SketchConfig = SketchConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `documents`.

    Two documents match if the Jaccard similarity of their shingle sets is at least the threshold.
    `component_id` is the smallest id in the connected component, and that document is `kept`.
    Texts with no words and rows with a null id match nothing and are kept. Rows that share an id
    are treated as one document with the matches of all its texts. Only `doc_id` and `text` are read.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    signatures_df = with_struct_fields(
        texts, map_texts(sketching.signatures, "text", SIGNATURE_SCHEMA)
    )
    signatures_df = materialize(signatures_df.drop("text"))
    with IterationCheckpoints(documents.sparkSession) as checkpoints:
        components_df = _merge_components(
            *_deduplicate_shingle_sets(signatures_df, checkpoints),
            texts,
            sketching,
            sizes,
        )
    component_id = F.coalesce("component", "id")
    return join_on_keys(signatures_df, components_df, ["id"], "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    sketching: SketchConfig = SketchConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Drop near duplicates, preserving all columns. For a repeated id, keep the minimum `text`."""
    groups_df = group_near_duplicates(documents, sketching, sizes).dropna(
        subset="doc_id"
    )
    id_counts_df = groups_df.groupBy("doc_id", "kept").count()
    duplicate_ids_df, (n_duplicate_ids, n_repeated_ids) = materialize_with_aggregates(
        id_counts_df.filter("NOT kept OR count > 1"), F.count("*"), F.count_if("kept")
    )

    def filter_documents(ids_df: DataFrame, n_ids: int, how: str) -> DataFrame:
        ids_df = broadcast_if_small(ids_df.select("doc_id"), n_ids)
        return documents.join(ids_df, documents["doc_id"] == ids_df["doc_id"], how)

    unique_df = filter_documents(duplicate_ids_df, n_duplicate_ids, "left_anti")
    if not n_repeated_ids:
        return unique_df
    repeated_df = filter_documents(
        duplicate_ids_df.filter("kept"), n_repeated_ids, "left_semi"
    )
    first_row = F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("first")
    return unique_df.union(
        repeated_df.groupBy("doc_id").agg(first_row).select("first.*")
    )


def _deduplicate_shingle_sets(
    signatures_df: DataFrame, checkpoints: IterationCheckpoints
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets keyed by minimum id, and edges from exact duplicates to that id."""
    valid_df = signatures_df.filter("n_shingles > 0 AND id IS NOT NULL")
    signature_aggs = [F.first(name).alias(name) for name in ("bands", *SKETCH_COLUMNS)]
    sets_df = valid_df.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("n"), *signature_aggs
    )
    sets_df = checkpoints.advance(sets_df)
    canonical_df = sets_df.filter("n > 1").select(
        "digest", F.col("id").alias("component")
    )
    return sets_df, join_on_keys(valid_df, canonical_df, ["digest"]).select(
        "id", "component"
    )


def _merge_components(
    sets_df: DataFrame,
    known: DataFrame,
    texts: DataFrame,
    sketching: SketchConfig,
    sizes: TaskSizes,
) -> DataFrame:
    """Merge the `known` components using all verified matches between shingle sets."""
    spark = sets_df.sparkSession
    with IterationCheckpoints(spark) as bucket_checkpoints, IterationCheckpoints(
        spark
    ) as sketch_checkpoints, IterationCheckpoints(spark) as pair_checkpoints:
        buckets_df = bucket_checkpoints.advance(find_colliding_buckets(sets_df))
        sketches_df = sketch_checkpoints.advance(
            filter_by_ids(sets_df.select("id", *SKETCH_COLUMNS), buckets_df)
        )

        def run_merge_pass(
            buckets_df: DataFrame, top_k: int
        ) -> tuple[DataFrame, DataFrame | None]:
            """Return the components after one pass and the candidates beyond `top_k`, if any."""
            tiles_df = tile_rows(
                buckets_df, sketches_df, sizes.block_rows, across_blocks=top_k > 1
            )
            is_overflow = F.col("rank") > top_k
            pairs, n_overflow = pair_checkpoints.advance_with(
                find_nearest_candidates(tiles_df, sketching, top_k),
                F.count_if(is_overflow),
            )
            edges_df = _confirmed(pairs.filter(~is_overflow), texts, sketching, sizes)
            components_df = connected_components(known.union(edges_df))
            return components_df, pairs.filter(is_overflow) if n_overflow else None

        # The first pass compares only within blocks: it is linear and merges most of a large cluster.
        top_k, pending_df = 1, None
        known, _ = run_merge_pass(buckets_df, top_k)
        while True:
            buckets_df = find_unresolved_buckets(buckets_df, known, pending_df)
            buckets_df, max_outsiders = bucket_checkpoints.advance_with(
                buckets_df, F.max("outsiders")
            )
            if not max_outsiders:
                return known
            if pending_df is None and max_outsiders > sizes.crowd_rows:
                buckets_df = prune_skewed_buckets(
                    buckets_df, texts, sketching, sizes.crowd_rows
                )
                buckets_df = bucket_checkpoints.advance(
                    find_unresolved_buckets(
                        bucket_checkpoints.advance(buckets_df), known, None
                    )
                )
            top_k *= sizes.quota_growth
            known, pending_df = run_merge_pass(buckets_df, top_k)
            if pending_df is None:
                return known


def _confirmed(
    pairs: DataFrame, texts: DataFrame, sketching: SketchConfig, sizes: TaskSizes
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold.

    Pairs are hash-partitioned over a square grid by both ids. Each text is shuffled once per cell
    that needs it rather than once per pair, and a document with many candidates is not a hot key.
    """
    endpoint_id = F.explode(F.array("id", "partner")).alias("id")
    endpoints_df = pairs.select(endpoint_id, "size")
    endpoints_df, (n_ids, n_shingles, n_endpoints) = materialize_with_aggregates(
        endpoints_df.groupBy("id").agg(
            F.max("size").alias("size"), F.count("*").alias("ends")
        ),
        F.count("*"),
        F.sum("size"),
        F.sum("ends"),
    )
    if not n_ids:
        return pairs.select("id", "partner")
    n_cores = pairs.sparkSession.sparkContext.defaultParallelism
    n_cells = max(n_endpoints / 2 / sizes.cell_pairs, _CELLS_PER_CORE * n_cores)
    grid_size = math.ceil(max(2 * n_shingles / sizes.cell_shingles, math.sqrt(n_cells)))
    cell_id = F.pmod(F.xxhash64("id"), grid_size) * grid_size + F.pmod(
        F.xxhash64("partner"), grid_size
    )
    partners = F.collect_list(F.nullif("partner", "id")).alias("partners")
    assignments_df = (
        pairs.select(cell_id.alias("cell"), "partner", endpoint_id)
        .groupBy("cell", "id")
        .agg(partners)
    )
    texts = texts.join(
        broadcast_if_small(endpoints_df.select("id"), n_ids), "id", "left_semi"
    )
    cells = assignments_df.join(texts.withColumn("text", sanitize_text("text")), "id")
    return map_groups(
        partial(_verify_candidates, sketching),
        cells,
        "cell",
        "id",
        "id long, partner long",
    )


def _verify_candidates(
    sketching: SketchConfig, cells: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    documents = (
        pa.table(cells).group_by(["id", "text"], use_threads=False).aggregate([])
    )
    set_batches = map(
        sketching.shingle_sets, text_slices(documents["text"].combine_chunks())
    )
    sets_by_id = defaultdict(list)
    for doc_id, shingles in zip(
        documents["id"].to_pylist(), (s for batch in set_batches for s in batch)
    ):
        sets_by_id[doc_id].append(shingles)
    edges = [
        (doc_id, partner)
        for doc_id, partners in zip(cells["id"].to_pylist(), cells["partners"])
        for partner in partners.as_py()
        if any(
            sketching.are_alike(*pair)
            for pair in product(sets_by_id[doc_id], sets_by_id[partner])
        )
    ]
    yield pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["id", "partner"]
    )
