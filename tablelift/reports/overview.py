"""Project the migration's tables onto a common schema to list or compare database states."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelift import schema
from tablelift.database import Database
from tablelift.operators.ids import get_max_id
from tablelift.operators.mutations import union_all


class OverviewColumns(NamedTuple):
    """The source columns that summarize a row: its id, referenced id, name and main value."""

    row_id: str = "id"
    ref_id: str | None = None
    name: str | None = "name"
    value: str | None = None


OVERVIEW_COLUMNS = {
    schema.MODULES: OverviewColumns(value="state"),
    schema.REGISTRY: OverviewColumns(ref_id="res_id", value="model"),
    schema.VIEWS: OverviewColumns(ref_id="inherit_id", value="arch_db"),
    schema.FIELDS: OverviewColumns(),
    schema.DEFAULTS: OverviewColumns(ref_id="field_id", value="json_value"),
    schema.GROUP_LINKS: OverviewColumns(row_id="gid", ref_id="hid"),
    schema.USERS: OverviewColumns(value="chatter_position"),
    schema.UNITS_OF_MEASURE: OverviewColumns(),
    schema.LEAVE_TYPES: OverviewColumns(value="request_unit"),
}

_OVERVIEW_TYPES = OverviewColumns(
    row_id="bigint", ref_id="bigint", name="string", value="string"
)

# Output columns other than ids and strings, mapped to (data type, *candidate source columns).
_TYPED_COLUMNS = {
    "flag": ("boolean", "active", "noupdate"),
    "write_date": ("timestamp_ntz", "write_date"),
    "factor": ("decimal(18,6)", "factor"),
    "validity_start": ("date", "validity_start"),
}

# Tables in which the built-in steps generate ids for inserted rows.
GENERATED_ID_TABLES = (schema.MODULES, schema.DEFAULTS)


def build_overview(
    database: Database,
    baseline: Database | None = None,
    tables: Iterable[str] = OVERVIEW_COLUMNS,
) -> DataFrame:
    """Return one row per source row with `table_name`, `row_id`, `ref_id`, `name` and `value`.

    Modules and defaults inserted since `baseline` get a null id, because callers must not rely on
    generated ids. Results then compare equal across runs and against database-assigned ids.
    """
    dfs = []
    for table in tables:
        columns = get_overview_columns(table, database[table].columns, F.col)
        if baseline is not None and table in GENERATED_ID_TABLES:
            columns["row_id"] = original_id(baseline[table])
        aliased_cols = [column.alias(name) for name, column in columns.items()]
        dfs.append(
            database[table].select(F.lit(table).alias("table_name"), *aliased_cols)
        )
    return union_all(dfs)


def build_typed_overview(database: Database) -> DataFrame:
    """Return the overview of all tables with added boolean, timestamp, decimal and date columns."""
    dfs = []
    for table, df in database.tables.items():
        columns = get_overview_columns(table, df.columns, F.col)
        for name, (data_type, *sources) in _TYPED_COLUMNS.items():
            candidate_cols = (
                F.col(source) for source in sources if source in df.columns
            )
            columns[name] = next(candidate_cols, F.lit(None)).cast(data_type)
        aliased_cols = [column.alias(name) for name, column in columns.items()]
        dfs.append(df.select(F.lit(table).alias("table_name"), *aliased_cols))
    return union_all(dfs)


def build_links_and_defaults_overview(
    database: Database, baseline: Database | None = None
) -> DataFrame:
    """Return the overview of group links and defaults, the tables the statement step modifies."""
    overview = build_overview(database, baseline, [schema.GROUP_LINKS, schema.DEFAULTS])
    return overview.selectExpr("table_name", "row_id", "ref_id", "value AS json_value")


def get_overview_columns(
    table: str, available_columns: list[str], get_column: Callable[[str], Column]
) -> dict[str, Column]:
    """Return a table's overview column expressions, using null for missing source columns."""
    sources = OVERVIEW_COLUMNS.get(table, OverviewColumns())
    return {
        name: (get_column(source) if source in available_columns else F.lit(None)).cast(
            data_type
        )
        for name, source, data_type in zip(
            OverviewColumns._fields, sources, _OVERVIEW_TYPES
        )
    }


def original_id(before: DataFrame) -> Column:
    """Return `id` for pre-existing rows, or null if it exceeds the maximum id in `before`."""
    return F.when(F.col("id") <= get_max_id(before), F.col("id"))


def with_old_id(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add an `old_id` column that equals `id` for pre-existing rows and is null for new rows."""
    other_cols = [name for name in after.columns if name != "id"]
    return after.select("id", original_id(before).alias("old_id"), *other_cols)
