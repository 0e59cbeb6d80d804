"""Writes that depend on whether a key exists: insert-if-absent, upsert and merge.

Key comparison is null-safe, because a null in a key column is a meaningful value; for example, a
default with a null user applies to all users. Updates and inserts use two joins rather than one
full outer join, because Spark cannot split skewed keys in the latter. The second join reads only
the table's distinct keys. Both joins read the source, so materialize it if it is costly to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelift.operators.ids import assign_ids, get_max_id
from tablelift.operators.joins import flag_matching, semi_join, anti_join
from tablelift.operators.mutations import delete, insert, update_from
from tablelift.operators.screening import (
    ValidationResult,
    require_unique,
    validate_rows,
)
from tablelift.workspace import materialize


def get_latest_per_key(
    rows: DataFrame, on: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order_by`, with nulls sorting first.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before
    the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in on]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    return rows.groupBy(*on).agg(latest).select(*on, "_latest.*").select(*rows.columns)


def validate_candidates(
    rows: DataFrame, on: Sequence[str], required: Sequence[str]
) -> ValidationResult:
    """Deduplicate candidate rows to one per key, rejecting incomplete or conflicting rows.

    Exact duplicates are collapsed. A row with a null in a `required` column is rejected as
    `missing_key`. If a key's rows differ in another column, all are rejected as `conflicting_values`.
    """
    deduplicated = materialize(rows.distinct())
    conflicting_keys = (
        deduplicated.groupBy(*on)
        .agg(F.count("*").alias("_variants"))
        .filter("_variants > 1")
    )
    flagged = flag_matching(
        deduplicated, conflicting_keys, on, "_disputed", nulls_match=True
    )
    reason = F.coalesce(
        *[F.when(F.col(name).isNull(), "missing_key") for name in required],
        F.when(F.col("_disputed"), "conflicting_values"),
    )
    return ValidationResult(
        *(df.drop("_disputed") for df in validate_rows(flagged, reason))
    )


def insert_if_absent(
    table: DataFrame,
    rows: DataFrame,
    on: Sequence[str],
    *,
    id_column: str | None = None,
    assume_unique: bool = False,
) -> DataFrame:
    """Insert the rows whose key is not in the table, leaving existing rows unchanged.

    Duplicate keys in `rows` raise `DataError`; `assume_unique` skips this check. Use
    `validate_candidates` to filter out such rows instead of failing.
    """
    if not assume_unique:
        require_unique(rows, on)
    new_rows = anti_join(rows, table, on, nulls_match=True, hot_keys=False)
    return insert(table, new_rows, id_column=id_column)


def upsert(
    table: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    *,
    batch_by: Sequence[str] | None = None,
    id_column: str | None = None,
    assume_unique: bool = False,
) -> DataFrame:
    """Update every row that matches a source key, and insert the unmatched source rows.

    With `batch_by`, source rows with equal values in those columns are inserted all-or-nothing:
    if any table row has a batch's values, all inserts for that batch are skipped.
    """
    updated = update_from(
        table, source, on, assume_unique=assume_unique, nulls_match=True
    )
    new_rows = anti_join(
        source, table, batch_by or on, nulls_match=True, hot_keys=bool(batch_by)
    )
    return insert(updated, _assign_new_ids(new_rows, table, on, id_column))


def update_else_insert(
    table: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    *,
    id_column: str | None = None,
    assume_unique: bool = False,
) -> DataFrame:
    """Apply only updates if any `source` key exists in the table; otherwise insert all its rows."""
    if semi_join(source, table, on, nulls_match=True, hot_keys=False).isEmpty():
        return insert(table, source, id_column=id_column)
    return update_from(table, source, on, assume_unique=assume_unique, nulls_match=True)


def merge(
    table: DataFrame,
    changes: DataFrame,
    on: Sequence[str],
    *,
    delete_flag: str,
    id_column: str | None = None,
    assume_unique: bool = False,
) -> DataFrame:
    """Apply one change per key: a delete if its `delete_flag` is true, otherwise an upsert.

    New ids start above the original table's maximum, so the ids of deleted rows are not reused.
    """
    flagged = table.withColumn(delete_flag, F.lit(False))
    updated = update_from(
        flagged, changes, on, assume_unique=assume_unique, nulls_match=True
    )
    retained = delete(updated, F.col(delete_flag)).drop(delete_flag)
    upserts = delete(changes, F.col(delete_flag)).drop(delete_flag)
    new_rows = anti_join(upserts, table, on, nulls_match=True, hot_keys=False)
    return insert(retained, _assign_new_ids(new_rows, table, on, id_column))


def _assign_new_ids(
    rows: DataFrame, table: DataFrame, order_by: Sequence[str], id_column: str | None
) -> DataFrame:
    if id_column is None:
        return rows
    return assign_ids(rows, get_max_id(table, id_column), order_by, id_column)
