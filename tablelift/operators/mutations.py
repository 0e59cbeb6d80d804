"""UPDATE, DELETE and INSERT for DataFrames.

Each operation returns the full updated table, preserving column order and types. As in SQL, a
condition that evaluates to null does not match the row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelift.errors import SchemaError
from tablelift.functions.literals import is_true
from tablelift.operators.ids import assign_ids, get_max_id
from tablelift.operators.joins import cast_like, flag_matching, join_on_keys
from tablelift.operators.screening import require_unique

Assignments = Mapping[str, Any]


def update(
    target: DataFrame, assignments: Assignments, where: Column | None = None
) -> DataFrame:
    """Set columns to expressions or literals, on all rows or only those matching `where`.

    The condition and all assignments are evaluated against the original row.
    """
    require_columns(target, assignments)
    updated_cols = {}
    for name, value in assignments.items():
        new_value = F.lit(value).cast(target.schema[name].dataType)
        updated_cols[name] = (
            new_value
            if where is None
            else F.when(where, new_value).otherwise(F.col(name))
        )
    return target.withColumns(updated_cols)


def update_matching(
    target: DataFrame,
    keys_df: DataFrame,
    on: Sequence[str],
    assignments: Assignments,
    **options: bool,
) -> DataFrame:
    """Update rows whose key is in `keys_df`, which may contain duplicates.

    `options` are passed to `join_on_keys`.
    """
    flagged = flag_matching(target, keys_df, on, "_matched", **options)
    return update(flagged, assignments, F.col("_matched")).drop("_matched")


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    *,
    assume_unique: bool = False,
    nulls_match: bool = False,
    hot_keys: bool = True,
) -> DataFrame:
    """Update each row with the values of the matching `source` row, including nulls.

    All non-key columns of `source` are assigned. Duplicate source keys raise `DataError`. That
    check costs an extra scan of the source keys; pass `assume_unique` to skip it when the source
    is already deduplicated by key.
    """
    require_columns(target, source.columns)
    if not assume_unique:
        require_unique(source if nulls_match else source.dropna(subset=list(on)), on)
    aliases = {name: f"_new_{name}" for name in source.columns if name not in on}
    source = source.withColumnsRenamed(aliases).withColumn("_matched", F.lit(True))
    joined = join_on_keys(
        target, source, on, "left", nulls_match=nulls_match, hot_keys=hot_keys
    )
    assignments = {name: F.col(alias) for name, alias in aliases.items()}
    return update(joined, assignments, F.col("_matched")).drop(
        "_matched", *aliases.values()
    )


def delete(target: DataFrame, where: Column) -> DataFrame:
    """Delete rows where the condition is true. Rows where it is null are kept."""
    return target.filter(~is_true(where))


def insert(
    target: DataFrame, source: DataFrame, *, id_column: str | None = None
) -> DataFrame:
    """Append `source` without deduplicating. Columns missing from `source` are set to null.

    With `id_column`, the new rows are sorted by their values and assigned ids following the
    target's maximum id. Raises `SchemaError` if `source` has a column that `target` lacks.
    """
    require_columns(target, source.columns)
    if id_column:
        source = assign_ids(
            source, get_max_id(target, id_column), source.columns, id_column
        )
    return target.unionByName(
        cast_like(source, target, source.columns), allowMissingColumns=True
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `SchemaError` if any of the given columns is missing from `df`."""
    missing_cols = sorted(set(columns) - set(df.columns))
    if missing_cols:
        raise SchemaError(f"the table has no column {', '.join(missing_cols)}")
