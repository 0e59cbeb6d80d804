"""Table profiling: column statistics, distinct counts and balanced id ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_DISTINCT_SKETCH_BITS = 14
# Ranks are exact up to this many rows, and accurate to about 0.1 percent above that.
_QUANTILE_SKETCH_SIZE = 4096
# Each scan task emits its own sketches. They are first merged into this many groups, so that the
# final task does not receive one sketch per file of a large table.
_MERGE_GROUPS = 256


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `row_count`, `null_count`, `max_number` and `max_length` per column in one scan.

    `max_number` is set only for integer columns and `max_length` only for string columns.
    """

    def build_stats(name: str) -> Column:
        data_type = df.schema[name].dataType
        max_number = F.max(name) if isinstance(data_type, IntegralType) else F.lit(None)
        max_length = (
            F.max(F.length(name)) if isinstance(data_type, StringType) else F.lit(None)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            max_number.cast("bigint").alias("max_number"),
            max_length.cast("bigint").alias("max_length"),
        )

    return df.agg(F.array(*map(build_stats, columns)).alias("columns")).select(
        F.inline("columns")
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Compute a `distinct_estimate` and exact `row_count` and `null_count` per column in one scan."""

    def build_sketch(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("rows"),
            F.count(name).alias("filled"),
            F.hll_sketch_agg(name, _DISTINCT_SKETCH_BITS).alias("sketch"),
        )

    # Hash values first so that the sketch supports every data type and counts empty strings.
    hashed_df = df.withColumns(
        {name: F.when(F.isnotnull(name), F.xxhash64(name)) for name in df.columns}
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        _aggregate_by_merge_group(
            hashed_df, F.array(*map(build_sketch, df.columns)).alias("columns")
        )
        .select(F.inline("columns"))
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - F.sum("filled")).alias("null_count"),
            F.least(estimate, F.sum("filled")).alias("distinct_estimate"),
        )
    )


def compute_balanced_ranges(df: DataFrame, column: str, num_ranges: int) -> DataFrame:
    """Split an integer column into contiguous ranges with roughly equal row counts.

    Returns `range_no`, the inclusive `low_id` and `high_id`, and the exact `row_count`. No range is
    empty, so too few distinct values yield fewer than `num_ranges` ranges. Boundaries come from a
    KLL sketch over 64-bit integers, because `percentile_approx` loses precision above 2^53.
    """
    ids = df.select(F.col(column).cast("bigint").alias("id")).dropna()
    sketches = _aggregate_by_merge_group(
        ids,
        F.kll_sketch_agg_bigint("id", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        F.min("id").alias("lowest"),
        F.max("id").alias("highest"),
    )
    ranks = F.lit([(i + 1) / num_ranges for i in range(num_ranges)])
    merged_sketch = F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    quantiles = F.when(
        F.min("lowest").isNotNull(),
        F.kll_sketch_get_quantile_bigint(merged_sketch, ranks),
    )
    min_id, max_id, boundaries = sketches.agg(
        F.min("lowest"), F.max("highest"), quantiles
    ).first()

    upper_bounds = sorted({*boundaries[:-1], max_id}) if boundaries else [0]
    lower_bounds = [min_id or 0] + [upper + 1 for upper in upper_bounds[:-1]]
    range_no = F.coalesce(
        *[F.when(F.col("id") <= upper, i) for i, upper in enumerate(upper_bounds, 1)]
    )
    return (
        ids.groupBy(range_no.alias("range_no"))
        .agg(F.count("*").alias("row_count"))
        .select(
            "range_no",
            F.element_at(F.lit(lower_bounds), F.col("range_no"))
            .cast("bigint")
            .alias("low_id"),
            F.element_at(F.lit(upper_bounds), F.col("range_no"))
            .cast("bigint")
            .alias("high_id"),
            "row_count",
        )
    )


def _aggregate_by_merge_group(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute partial aggregates per merge group, plus one over no rows so the result is never empty."""
    grouped = df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
    return grouped.agg(*aggregates).drop("_group").union(df.limit(0).agg(*aggregates))
