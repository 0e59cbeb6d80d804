"""Diff two versions of a table by key, or by row content when there is no reliable key.

Comparisons are null-safe. A column present in only one version is treated as null in the other.
Keyed rows are compared by 128-bit hash, so shuffle size depends on row count, not row width.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelift.database import Database
from tablelift.functions.columns import escaped, row_hash
from tablelift.operators.mutations import union_all
from tablelift.workspace import materialize_with_aggregates

_REPEAT_CHUNK_SIZE = 100_000


def diff_keys(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the key and `change_kind` of each changed row. The key must be unique and non-null."""
    return _classify_changes(*_align_schemas(before, after), key_cols).filter(
        "change_kind IS NOT NULL"
    )


def diff_rows(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return changed rows, matched by a unique, non-null key, or by content if `key_cols` is empty.

    `change_kind` is `insert`, `delete` or `update`. `old` and `new` hold the full row as a struct,
    or null if the row does not exist in that version.
    """
    before, after = _align_schemas(before, after)
    if key_cols:
        return _attach_row_values(
            diff_keys(before, after, key_cols), before, after, list(key_cols)
        )
    row_struct = F.struct(*map(escaped, before.columns))
    count_delta = F.col("count_after") - F.col("count_before")
    return _repeat_rows(diff_row_counts(before, after), F.abs(count_delta)).select(
        F.when(count_delta > 0, "insert").otherwise("delete").alias("change_kind"),
        F.when(count_delta < 0, row_struct).alias("old"),
        F.when(count_delta > 0, row_struct).alias("new"),
    )


def diff_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose `count_before` and `count_after` differ."""
    return _count_occurrences(*_align_schemas(before, after)).filter(
        "count_before <> count_after"
    )


def summarize_changes(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row with `rows_before`, `rows_after`, `inserted`, `updated` and `deleted`.

    If `key_cols` is empty, rows are matched by content and `updated` is always 0.
    """
    before, after = _align_schemas(before, after)
    if key_cols:
        return _classify_changes(before, after, key_cols).selectExpr(
            "count_if(change_kind IS DISTINCT FROM 'insert') AS rows_before",
            "count_if(change_kind IS DISTINCT FROM 'delete') AS rows_after",
            "count_if(change_kind = 'insert') AS inserted",
            "count_if(change_kind = 'update') AS updated",
            "count_if(change_kind = 'delete') AS deleted",
        )
    return _count_occurrences(_hash_rows(before, []), _hash_rows(after, [])).selectExpr(
        "coalesce(sum(count_before), 0) AS rows_before",
        "coalesce(sum(count_after), 0) AS rows_after",
        "coalesce(sum(greatest(count_after - count_before, 0)), 0) AS inserted",
        "0L AS updated",
        "coalesce(sum(greatest(count_before - count_after, 0)), 0) AS deleted",
    )


def summarize_table_changes(
    before: Database, after: Database, tables: Iterable[str] | None = None
) -> DataFrame:
    """Return the `summarize_changes` counts and a `dropped` flag for each table."""
    summaries = []
    for table in tables or {**before.tables, **after.tables}:
        old_df, new_df = get_table_versions(before, after, table)
        if old_df is new_df:
            count_exprs = ("count(*) AS rows_before", "count(*) AS rows_after")
            counts = old_df.selectExpr(
                *count_exprs, "0L AS inserted", "0L AS updated", "0L AS deleted"
            )
        else:
            counts = summarize_changes(old_df, new_df, get_row_key(old_df, new_df))
        dropped = F.lit(table not in after).alias("dropped")
        summaries.append(counts.select(F.lit(table).alias("table_name"), "*", dropped))
    return union_all(summaries)


def get_table_versions(
    before: Database, after: Database, table: str
) -> tuple[DataFrame, DataFrame]:
    """Return the before and after versions of a table, treating a missing version as empty."""
    old_df = before[table] if table in before else after[table].limit(0)
    return old_df, after[table] if table in after else old_df.limit(0)


def get_row_key(before: DataFrame, after: DataFrame) -> list[str]:
    """Return the key columns for a diff: `id` if both versions have it, otherwise none."""
    return ["id"] if "id" in before.columns and "id" in after.columns else []


def _align_schemas(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return both DataFrames with the same column names, order and types."""
    if before.dtypes == after.dtypes:
        return before, after
    before = before.unionByName(after.limit(0), allowMissingColumns=True)
    return before, before.limit(0).unionByName(after, allowMissingColumns=True)


def _attach_row_values(
    keys_df: DataFrame, before: DataFrame, after: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Look up the `old` and `new` rows of changed keys. A version with none is not rescanned."""
    change_kind = F.col("change_kind")
    escaped_keys = [escaped(name) for name in key_cols]
    has_key = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in escaped_keys))
    keys_df, (n_keys, n_old, n_new) = materialize_with_aggregates(
        keys_df,
        F.count("*"),
        F.count_if(has_key & (change_kind != "insert")),
        F.count_if(has_key & (change_kind != "delete")),
    )
    old_df = (before if n_old else before.limit(0)).select(
        *escaped_keys, F.struct("*").alias("old")
    )
    new_df = (after if n_new else after.limit(0)).select(
        *escaped_keys, F.struct("*").alias("new")
    )
    if n_old == n_keys:
        # With no inserts, every changed key has an old row, so an inner join covers all changes.
        changes = old_df.join(keys_df.select(*escaped_keys), key_cols)
        change_kind = F.when(F.col("new").isNull(), "delete").otherwise("update")
    else:
        changes = keys_df.join(
            old_df.join(keys_df, key_cols, "left_semi"), key_cols, "left"
        )
    changes = changes.join(
        new_df.join(keys_df, key_cols, "left_semi"), key_cols, "left"
    )
    return changes.select(change_kind.alias("change_kind"), "old", "new")


def _classify_changes(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old != new, "update")
    )
    joined = _hash_rows(before, key_cols, "old").join(
        _hash_rows(after, key_cols, "new"), list(key_cols), "full"
    )
    return joined.select(*map(escaped, key_cols), change_kind.alias("change_kind"))


def _hash_rows(
    df: DataFrame, key_cols: Sequence[str], output_col: str = "digest"
) -> DataFrame:
    value_fields = [field for field in df.schema if field.name not in key_cols]
    digest = F.struct(
        row_hash(value_fields, 1).alias("high"), row_hash(value_fields, 2).alias("low")
    )
    return df.select(*map(escaped, key_cols), digest.alias(output_col))


def _count_occurrences(before: DataFrame, after: DataFrame) -> DataFrame:
    combined = before.withColumn("_after", F.lit(False)).union(
        after.withColumn("_after", F.lit(True))
    )
    return combined.groupBy(*map(escaped, before.columns)).agg(
        F.count_if(~F.col("_after")).alias("count_before"),
        F.count_if("_after").alias("count_after"),
    )


def _repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Repeat each row a positive number of times, exploding in chunks to limit array size."""
    chunks = df.withColumn(
        "_run", F.explode(F.sequence(F.lit(0), times - 1, F.lit(_REPEAT_CHUNK_SIZE)))
    )
    copy_indices = F.sequence(
        F.lit(1), F.least(times - F.col("_run"), F.lit(_REPEAT_CHUNK_SIZE))
    )
    return chunks.withColumn("_copy", F.explode(copy_indices)).drop("_run", "_copy")
