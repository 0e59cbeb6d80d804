"""Shared classifier training utilities: fold assignment, bounded sampling and sparse matrices."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelift.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
    row_sums,
    to_list_array,
)
from tablelift.llm.frames import deterministic_uniform
from tablelift.llm.tasks import map_batches

Model = TypeVar("Model")

SPARSE_ROW_SCHEMA = "columns array<int>, values array<float>"


def assign_fold(doc_id: Column | str, num_folds: int) -> Column:
    """Assign a fold from the CRC-32 of the document id as a string. A null id gets a null fold."""
    return (
        F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"))
        % num_folds
    )


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int,
    downsample_factor: Column | float = 1.0,
) -> DataFrame:
    """Sample up to `max_rows` labelled ids by hash and return their text and label columns.

    A label row is `downsample_factor` times less likely to be sampled than others. Sampling reads
    only the labels, and the bounded result is broadcast-joined to the texts. Rows with the same
    text and labels are deduplicated.
    """
    sampled_labels = (
        labels.distinct()
        .orderBy(deterministic_uniform("doc_id") * downsample_factor, *labels.columns)
        .limit(max_rows)
    )
    texts = documents.select("doc_id", "text")
    return texts.join(F.broadcast(sampled_labels), "doc_id").drop("doc_id").distinct()


def fit_on_executor(fit_func: Callable[[pa.Table], Model], sample: DataFrame) -> Model:
    """Fit a model to a bounded sample on one executor, collecting only the model to the driver."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            yield pa.record_batch(
                {"model": [pickle.dumps(fit_func(pa.Table.from_batches(all_batches)))]}
            )

    model_rows = map_batches(
        fit_partition, sample.repartition(1), "model binary"
    ).collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else fit_func(sample.limit(0).toArrow())
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def from_arrow(cls, table: pa.Table, width: int) -> SparseRows:
        """Build a matrix from a table with the `SPARSE_ROW_SCHEMA` columns."""
        columns, offsets = from_lists(table["columns"])
        return cls(offsets, columns, from_lists(table["values"])[0], width)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow array with one `SPARSE_ROW_SCHEMA` struct per row."""
        columns = to_list_array(self.columns.astype(np.int32), self.offsets)
        values = to_list_array(self.values.astype(np.float32), self.offsets)
        return to_struct_array(columns=columns, values=values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entry_idx = concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.columns[entry_idx],
            self.values[entry_idx],
            self.width,
        )

    def compact(self) -> tuple[np.ndarray, SparseRows]:
        """Return the indices of the non-empty columns and a matrix with only those columns."""
        is_used = np.zeros(self.width, bool)
        is_used[self.columns] = True
        used_columns = np.flatnonzero(is_used)
        column_map = np.empty(self.width, np.int32)
        column_map[used_columns] = np.arange(len(used_columns))
        return used_columns, SparseRows(
            self.offsets, column_map[self.columns], self.values, len(used_columns)
        )

    def with_column(self, values: np.ndarray | float) -> SparseRows:
        """Return the matrix with a dense column appended."""
        row_ends = self.offsets[1:]
        return SparseRows(
            self.offsets + np.arange(len(self.offsets)),
            np.insert(self.columns, row_ends, self.width),
            np.insert(self.values, row_ends, values),
            self.width + 1,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute `X @ weights`, given one weight per column."""
        return row_sums(self.values * weights.take(self.columns), self.offsets)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        """Compute `X.T @ row_weights`, given one weight per row."""
        products = self.values * np.repeat(row_weights, np.diff(self.offsets))
        return np.bincount(self.columns, products, self.width)
