"""Exact near-duplicate detection for embeddings, using a subspace pigeonhole similarity join.

Identical vectors are deduplicated first. In each block of `tablelift.llm.subspaces`, a vector is
indexed in its home cell and probes the cells within the block's distance budget. Pairs that are
close in a block become candidates and are verified by cosine similarity. Each pair is counted only
in its first matching block, so tasks can return counts and spanning star edges instead of all
pairs, regardless of cluster density. Skewed cells are split into tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tablelift.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    pack_rows,
    to_struct_array,
    to_list_array,
    unpack_rows,
)
from tablelift.llm.components import connected_components, union_pairs
from tablelift.llm.frames import with_struct_fields
from tablelift.llm.subspaces import (
    KdTree,
    Subspaces,
    distance_factors,
    pair_dot_products,
    rescale_vectors,
)
from tablelift.llm.tasks import map_arrays
from tablelift.operators.joins import join_on_keys
from tablelift.workspace import IterationCheckpoints, materialize

MAX_DEPTH = 14
SAMPLE_ROWS_PER_CELL = 8

_MIN_SAMPLE_ROWS = 2048
_ASSIGNMENT_BATCH_SIZE = 1 << 22
_PROBES_PER_INDEXED_VECTOR = 8
_CHUNK_ROWS = 64


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    block_size: int = 8,
    cell_rows: int = 8192,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `embeddings`.

    Two rows are linked if the cosine similarity of their `embedding`, in double precision, is at
    least `threshold`. `component_id` is the smallest id in the connected component, and the row
    with that id is marked `kept`. A row has no links if its id is null, or if its vector is null,
    is zero, contains a null or non-finite value, or does not have the most common dimension.
    Duplicate rows are linked to each other, and rows with the same id share a component. Other
    columns are not read.

    Cells are fitted to hold up to `cell_rows` vectors, using a sample of at most
    `SAMPLE_ROWS_PER_CELL << MAX_DEPTH` rows. `cell_rows` and `block_size` do not affect the result.
    """
    is_float32 = embeddings.schema["embedding"].dataType.elementType == FloatType()
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    df = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )
    distinct_df = materialize(
        df.filter(_is_valid_vector())
        .groupBy("vector")
        .agg(F.min("id").alias("leader"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    dimension, n_vectors = _most_common_dimension(distinct_df)
    distinct_df = distinct_df.filter(F.size("vector") == dimension)
    space = Subspaces(dimension, threshold, block_size)
    index = _CellIndex.fit(
        distinct_df, space, n_vectors / cell_rows, np.float32 if is_float32 else float
    )

    with IterationCheckpoints(df.sparkSession) as checkpoints:
        assignments = map_arrays(
            index.place, "vector", "vector binary, code binary, cells array<long>"
        )
        tiles_df = _assign_tiles(
            checkpoints.advance(with_struct_fields(distinct_df, assignments)), cell_rows
        )
        schema = "node long, n_links long, leader long, root long"
        joined_df = tiles_df.groupBy("cell", "tile").applyInArrow(
            lambda tile: index.join(tile), schema
        )
        matches_df = materialize(joined_df)

    link_counts_df = matches_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    df = df.withColumn("vector", F.when(F.col("id").isNotNull(), F.col("vector")))
    df = join_on_keys(
        df, distinct_df.join(link_counts_df, "node", "left"), ["vector"], "left"
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    df = materialize(df.select("id", "leader", n_links.alias("n_links")))
    components_df = connected_components(
        matches_df.select("leader", "root").union(df.select("id", "leader"))
    )
    component = F.coalesce("component", "id")
    return join_on_keys(df, components_df, ["id"], "left").select(
        F.col("id").alias("vec_id"),
        "n_links",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def _is_valid_vector() -> Column:
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return (
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _most_common_dimension(distinct_df: DataFrame) -> tuple[int, int]:
    """Return the dimension with the most rows (smallest on a tie) and its distinct vector count."""
    lengths = distinct_df.groupBy(F.size("vector").alias("length"))
    lengths = lengths.agg(F.count("*").alias("vectors"), F.sum("copies").alias("rows"))
    most_common = lengths.orderBy(F.desc("rows"), "length").first()
    return (most_common.length, most_common.vectors) if most_common else (1, 0)


def _assign_tiles(assigned_df: DataFrame, cell_rows: int) -> DataFrame:
    """Return one row per vector and tile.

    A tile pairs one bucket of a cell's indexed vectors with one bucket of its probe vectors.
    """
    assignments_df = assigned_df.withColumn("mark", F.explode("cells")).drop("cells")
    assignments_df = assignments_df.withColumns(
        {"cell": F.shiftright("mark", 1), "is_home": F.col("mark") % 2 == 1}
    )
    grid_sizes_df = assignments_df.groupBy("cell").agg(
        F.ceil(F.count_if("is_home") / (2 * cell_rows)).alias("rows"),
        F.ceil(F.count("*") / (_PROBES_PER_INDEXED_VECTOR * cell_rows)).alias(
            "columns"
        ),
    )
    # Safe to broadcast: each block has at most 2 ** MAX_DEPTH cells.
    assignments_df = assignments_df.join(
        F.broadcast(grid_sizes_df.filter("rows > 0")), "cell"
    ).withColumns(
        {
            "row": F.when(F.col("is_home"), F.pmod(F.xxhash64("node"), F.col("rows"))),
            "column": F.pmod(F.xxhash64("node", "cell"), F.col("columns")),
        }
    )
    row = F.col("row")
    column = F.col("column")
    width = F.col("columns")
    probe_tiles = F.sequence(column, F.col("rows") * width - 1, width)
    home_tiles = F.coalesce(F.sequence(row * width, (row + 1) * width - 1), F.array())
    tiles_df = assignments_df.withColumn(
        "tile", F.explode(F.array_union(probe_tiles, home_tiles))
    )
    return tiles_df.select(
        *("cell", "tile", "node", "leader", "copies", "vector", "code", "is_home"),
        row.eqNullSafe(F.floor(F.col("tile") / width)).alias("resides"),
        (column == F.col("tile") % width).alias("probes"),
    )


@dataclass(frozen=True)
class _CellIndex:
    """An index with one k-d tree per block. A global cell id is `block << depth | cell`."""

    space: Subspaces
    trees: tuple[KdTree, ...]
    depth: int
    dtype: type

    @classmethod
    def fit(
        cls, distinct_df: DataFrame, space: Subspaces, n_cells: float, dtype: type
    ) -> _CellIndex:
        depth = min(math.ceil(math.log2(max(n_cells, 2))), MAX_DEPTH)
        sample_rows = max(SAMPLE_ROWS_PER_CELL << depth, _MIN_SAMPLE_ROWS)
        sample_df = (
            distinct_df.orderBy(F.xxhash64("leader"))
            .select("vector")
            .limit(sample_rows)
        )
        vectors = from_lists(sample_df.toArrow()["vector"])[0].reshape(
            -1, space.dimension
        )
        codes = space.codes(vectors if len(vectors) else np.ones((1, space.dimension)))
        trees = (
            KdTree.fit(space.block(codes, block), depth)
            for block in range(space.blocks)
        )
        return cls(space, tuple(trees), depth, dtype)

    def place(self, lists: pa.Array) -> Iterator[pa.Array]:
        """Pack vectors and assign them to cells, each encoded as `2 * cell_id + is_home`."""
        vectors = from_lists(lists)[0].reshape(len(lists), -1)
        batch_size = max(1, _ASSIGNMENT_BATCH_SIZE // (self.space.blocks << self.depth))
        for batch in np.split(vectors, range(batch_size, len(vectors), batch_size)):
            codes = self.space.codes(batch)
            points = []
            encoded_cells = []
            for block, tree in enumerate(self.trees):
                point, cell = tree.place(
                    self.space.block(codes, block), self.space.budget
                )
                points.append(point)
                encoded_cells.append(
                    2 * (block << self.depth | cell) + (np.diff(point, prepend=-1) > 0)
                )
            points = np.concatenate(points)
            encoded_cells = np.concatenate(encoded_cells)
            cells = to_list_array(
                encoded_cells[np.argsort(points)],
                lengths_to_offsets(np.bincount(points)),
            )
            yield to_struct_array(
                vector=pack_rows(batch), code=pack_rows(codes), cells=cells
            )

    def join(self, tile: pa.Table) -> pa.Table:
        """Return the link count and union-find root of each linked vector within a tile."""
        representative_ids = tile["leader"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right in self._links(tile):
            np.add.at(n_links, left, copy_counts[right])
            np.add.at(n_links, right, copy_counts[left])
            union_pairs(roots, left, right)
        columns = [tile["node"], n_links, representative_ids, representative_ids[roots]]
        return pa.table(columns, ["node", "n_links", "leader", "root"]).filter(
            n_links > 0
        )

    def _links(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        space = self.space
        block = tile["cell"][0].as_py() >> self.depth
        probe_rows = np.flatnonzero(tile["probes"])
        indexed_rows = np.flatnonzero(tile["resides"])
        # Vectors with the same home cell are compared in both directions. Count each pair once.
        order_key = np.where(tile["is_home"], tile["node"], -1)
        vectors, norms = rescale_vectors(unpack_rows(tile["vector"], self.dtype))
        indexed_vectors = vectors[indexed_rows]
        codes = unpack_rows(tile["code"], np.int16)
        *previous_factors, (probe_factors, indexed_factors) = (
            distance_factors(
                space.block(codes, n)[probe_rows], space.block(codes, n)[indexed_rows]
            )
            for n in range(block + 1)
        )
        for start in range(0, len(probe_rows) if len(indexed_rows) else 0, _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            chunk_rows = probe_rows[chunk]
            candidates = np.flatnonzero(
                probe_factors[chunk] @ indexed_factors.T <= space.budget
            )
            row, column = np.divmod(candidates, len(indexed_rows))
            dot_products = pair_dot_products(
                vectors[chunk_rows], indexed_vectors, row, column
            )
            is_match = (
                dot_products / (norms[chunk_rows[row]] * norms[indexed_rows[column]])
                >= space.threshold
            )
            is_match &= order_key[chunk_rows[row]] < order_key[indexed_rows[column]]
            row, column = row[is_match], column[is_match]
            for left, right in previous_factors if len(row) else ():
                is_first_match = (
                    pair_dot_products(left[chunk], right, row, column) > space.budget
                )
                row = row[is_first_match]
                column = column[is_first_match]
            yield chunk_rows[row], indexed_rows[column]
