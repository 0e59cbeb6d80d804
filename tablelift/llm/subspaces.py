"""Subspace blocks, distance bounds and range-join partitioning for a pigeonhole similarity join.

Unit vectors with cosine similarity `t` have squared distance `2 - 2t` under any rotation. If their
coordinates are split into equal blocks, at least one block contributes no more than an equal share
of that distance. Rotated coordinates are quantized to small integers, and the distance budget
allows for the rounding error. Distances within blocks are then exact, so every task agrees on the
first block in which a pair is within the budget.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tablelift.llm.arrays import lengths_to_offsets

# Small enough for every squared distance to be exact in single precision.
_SCALE = 1 << 10
# Above this pair density, a full matrix multiplication is cheaper than gathering individual pairs.
_DENSE_THRESHOLD = 1 / 64


@dataclass(frozen=True)
class Subspaces:
    """A random rotation of the vector space, split into blocks of `block_size` coordinates."""

    dimension: int
    threshold: float
    block_size: int

    @property
    def blocks(self) -> int:
        """Number of blocks, rounded up. The rotation spreads vectors evenly over the padded space."""
        return math.ceil(self.dimension / self.block_size)

    @property
    def budget(self) -> int:
        """Per-block share of the maximum squared distance between matching quantized vectors."""
        rounding_error = math.sqrt(self.blocks * self.block_size)
        max_distance = _SCALE * math.sqrt(2 - 2 * self.threshold) + rounding_error
        return math.ceil(max_distance**2 / self.blocks)

    @cached_property
    def _rotation(self) -> np.ndarray:
        shape = (self.blocks * self.block_size, self.dimension)
        q, r = np.linalg.qr(np.random.default_rng(0).standard_normal(shape))
        return (q * np.sign(np.diag(r))).T

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize vectors to integer codes."""
        scaled, norms = rescale_vectors(vectors)
        return np.rint(scaled @ self._rotation * (_SCALE / norms[:, None])).astype(
            np.int16
        )

    def block(self, codes: np.ndarray, block_idx: int) -> np.ndarray:
        """Return the coordinates of the given block."""
        return codes[:, block_idx * self.block_size : (block_idx + 1) * self.block_size]


@dataclass(frozen=True)
class KdTree:
    """A balanced k-d tree over one block. Level `n` splits coordinate `n` modulo the block size."""

    splits: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> KdTree:
        """Build a tree by splitting at sample medians. A poor sample affects speed, not recall."""
        splits = []
        cell_ids = np.zeros(len(sample), np.int64)
        for level in range(depth):
            values = sample[:, level % sample.shape[1]]
            offsets = lengths_to_offsets(np.bincount(cell_ids, minlength=1 << level))
            sorted_values = values[np.lexsort((values, cell_ids))]
            splits.append(
                sorted_values.take((offsets[:-1] + offsets[1:]) // 2, mode="clip") - 0.5
            )
            cell_ids = 2 * cell_ids + (values > splits[-1][cell_ids])
        return cls(tuple(splits))

    def place(
        self, points: np.ndarray, max_sq_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each point to its own cell and to higher-numbered cells within range.

        Returns the point index and cell id of each assignment. For two nearby points in different
        cells, exactly one is replicated to the other's cell.
        """
        point_idx = np.arange(len(points))
        cell_ids = np.zeros(len(points), np.int64)
        primary_cells = cell_ids.copy()
        sq_distances = np.zeros(points.shape, np.float32)
        for level, splits in enumerate(self.splits):
            axis = level % points.shape[1]
            primary_cells = 2 * primary_cells + (
                points[:, axis] > splits[primary_cells]
            )
            split_delta = np.repeat(points[point_idx, axis] - splits[cell_ids], 2)
            is_upper = np.tile([False, True], len(point_idx))
            point_idx = np.repeat(point_idx, 2)
            sq_distances = np.repeat(sq_distances, 2, axis=0)
            cell_ids = 2 * np.repeat(cell_ids, 2) + is_upper
            sq_distances[:, axis] = np.maximum(
                sq_distances[:, axis], ((split_delta > 0) != is_upper) * split_delta**2
            )
            keep_mask = (sq_distances.sum(axis=1) <= max_sq_distance) & (
                cell_ids >= primary_cells[point_idx]
            )
            point_idx = point_idx[keep_mask]
            cell_ids = cell_ids[keep_mask]
            sq_distances = sq_distances[keep_mask]
        return point_idx, cell_ids


def rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their norms, scaled exactly by powers of two to avoid overflow."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors *= np.ldexp(1.0, np.minimum(-exponents, 1000))
    return vectors, np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def distance_factors(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Augment two sets of points so that their dot products equal their squared distances."""
    left = left.astype(np.float32)
    right = right.astype(np.float32)
    left_sq_norms = (left**2).sum(axis=1)
    right_sq_norms = (right**2).sum(axis=1)
    return (
        np.column_stack((-2 * left, left_sq_norms, np.ones_like(left_sq_norms))),
        np.column_stack((right, np.ones_like(right_sq_norms), right_sq_norms)),
    )


def pair_dot_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the dot product of `left[i]` and `right[j]` for each given index pair."""
    if len(left_idx) > _DENSE_THRESHOLD * len(left) * len(right):
        return (left @ right.T)[left_idx, right_idx]
    return np.einsum(
        "ij,ij->i", left.take(left_idx, axis=0), right.take(right_idx, axis=0)
    )
