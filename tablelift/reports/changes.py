"""Change reports built from row-level diffs between two database states."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelift.database import Database
from tablelift.functions.columns import to_comparable
from tablelift.functions.literals import create_literal_df
from tablelift.operators.diff import (
    get_table_versions,
    diff_keys,
    diff_rows,
    get_row_key,
)
from tablelift.operators.joins import join_on_keys
from tablelift.operators.mutations import union_all
from tablelift.ownership import get_registry_entries
from tablelift.reports.overview import get_overview_columns
from tablelift.schema import FIELD_MODEL, MODULES, VIEW_MODEL, table_of
from tablelift.workspace import run_concurrently


def build_change_log(before: Database, after: Database) -> DataFrame:
    """Return one row per inserted row, deleted row and updated value, with overview columns."""

    def build_table_log(table: str) -> DataFrame:
        return _build_table_change_log(table, *get_table_versions(before, after, table))

    changed_tables = [*after.replaced_since(before), *after.dropped_since(before)]
    return union_all(
        run_concurrently(
            before.spark, build_table_log, changed_tables or list(before.tables)[:1]
        )
    )


def summarize_object_outcomes(
    before: Database, after: Database, names: Iterable[str]
) -> DataFrame:
    """Report each table or view as `kept`, `dropped` or `absent`, with its row count if kept."""
    dfs = []
    for name in dict.fromkeys(names):
        if name in after:
            outcome = "kept"
            count_df = after[name].agg(F.count("*").alias("row_count"))
        else:
            outcome = "dropped" if name in before else "absent"
            count_df = create_literal_df(
                before.spark, [{"row_count": None}], "row_count bigint"
            )
        label_cols = F.lit(name).alias("object_name"), F.lit(outcome).alias("outcome")
        dfs.append(count_df.select(*label_cols, "row_count"))
    return union_all(dfs)


def summarize_module_changes(before: Database, after: Database) -> DataFrame:
    """Return each module's old and new version and its counts of changed fields and views."""
    changed_keys = union_all(
        diff_keys(before[table_of(model)], after[table_of(model)], ["id"]).select(
            F.lit(model).alias("model"), F.col("id").alias("res_id")
        )
        for model in (FIELD_MODEL, VIEW_MODEL)
    )
    entries = get_registry_entries(after, FIELD_MODEL, VIEW_MODEL).select(
        "module", "model", "res_id"
    )
    change_counts = (
        join_on_keys(entries.distinct(), changed_keys, ["model", "res_id"], "left_semi")
        .groupBy("module")
        .agg(
            F.count_if(F.col("model") == FIELD_MODEL).alias("fields_changed"),
            F.count_if(F.col("model") == VIEW_MODEL).alias("views_changed"),
        )
    )
    old_modules = before[MODULES].selectExpr("id", "latest_version AS version_before")
    new_modules = after[MODULES].withColumnsRenamed(
        {"name": "module", "latest_version": "version_after"}
    )
    return (
        new_modules.join(old_modules, "id", "left")
        .select("module", "state", "version_before", "version_after")
        .join(change_counts, "module", "left")
        .fillna(0)
    )


def _build_table_change_log(
    table: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    if before is after:
        before = after = before.limit(0)
    key = get_row_key(before, after)
    changes = diff_rows(before, after, key)
    row_schema = changes.schema["new"].dataType
    change_kind = F.col("change_kind")
    old = F.col("old")
    new = F.col("new")
    overview_cols = get_overview_columns(
        table, row_schema.names, F.coalesce(new, old).getField
    )

    def build_entry(
        name: str | None, old_value: Column, new_value: Column, condition: Column
    ) -> Column:
        values = {
            "column_name": F.lit(name),
            "old_value": old_value,
            "new_value": new_value,
        }
        string_cols = [
            value.cast("string").alias(alias) for alias, value in values.items()
        ]
        return F.when(condition, F.struct(*string_cols))

    deleted, inserted = (
        F.when(change_kind == kind, overview_cols["value"])
        for kind in ("delete", "insert")
    )
    entries = [build_entry(None, deleted, inserted, change_kind != "update")]
    for field in row_schema:
        values = old[field.name], new[field.name]
        is_unchanged = F.equal_null(
            *[to_comparable(value, field.dataType) for value in values]
        )
        entries.append(
            build_entry(field.name, *values, (change_kind == "update") & ~is_unchanged)
        )
    # As in the overview, mask the ids of inserted rows: callers must not rely on generated ids.
    row_id = (
        F.when(change_kind != "insert", overview_cols["row_id"])
        if key
        else overview_cols["row_id"]
    )
    return changes.select(
        F.lit(table).alias("table_name"),
        row_id.alias("row_id"),
        overview_cols["ref_id"].alias("ref_id"),
        overview_cols["name"].alias("name"),
        change_kind,
        F.inline(F.array_compact(F.array(*entries))),
    )
