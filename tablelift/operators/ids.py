"""Sequential id generation for new rows, in place of a database sequence."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelift.workspace import materialize

# Number of low bits in which `monotonically_increasing_id` stores the row index within a partition.
_POSITION_BITS = 33


def get_max_id(df: DataFrame, column: str = "id") -> Column:
    """Return a scalar subquery for the maximum id, or 0 if there are no ids."""
    return df.agg(F.coalesce(F.max(column), F.lit(0))).scalar()


def assign_ids(
    df: DataFrame, start_after: Column, order_by: Sequence[str], column: str = "id"
) -> DataFrame:
    """Assign consecutive ids in `order_by` order, starting at `start_after` + 1.

    Rows are range partitioned and each task numbers its own partition. Only one count per partition
    is collected, to compute the offsets. The sorted rows are materialized first, because range
    bounds are resampled every time a plan runs and losing an executor must not change any id.
    Rows that tie on `order_by` share a partition, so it should be nearly unique to avoid skew.
    """
    position = F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    position_cols = {"_range": F.spark_partition_id(), "_position": position}
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))

    partition_counts = (
        sorted_df.groupBy("_range").count().select("*", start_after).collect()
    )
    first_ids, offset = {}, 0
    for partition_id, row_count, base_id in sorted(partition_counts):
        first_ids[partition_id] = base_id + offset + 1
        offset += row_count
    first_id_lookup = [
        first_ids.get(partition_id)
        for partition_id in range(max(first_ids, default=0) + 1)
    ]
    first_id = F.from_json(F.lit(json.dumps(first_id_lookup)), "array<bigint>")[
        F.col("_range")
    ]
    return sorted_df.withColumn(column, first_id + F.col("_position")).drop(
        *position_cols
    )
