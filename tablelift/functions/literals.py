"""Spark expressions for caller-supplied literals. Values are bound, never interpolated into SQL."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def map_value(value: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up a value in `mapping`, returning null if the value is null or unmapped."""
    if not mapping:
        return F.lit(None)
    lookup_map = F.create_map(
        *[F.lit(item) for entry in mapping.items() for item in entry]
    )
    return F.try_element_at(lookup_map, value)


def apply_renames(value: Column, renames: Mapping[Any, Any]) -> Column:
    """Return the renamed value, or the original if it is unmapped. Renames are not transitive."""
    return F.coalesce(map_value(value, renames), value)


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so no Python worker is needed."""
    rows_literal = F.from_json(
        F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows_literal))
