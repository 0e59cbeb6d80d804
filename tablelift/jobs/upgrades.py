"""Upgrade jobs: module ordering, field changes, and restoring views of modules ported later."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelift.jobs.running import commit
from tablelift.plans import fields
from tablelift.plans.restoration import VIEW_RESTORATIONS, restore_views
from tablelift.reports.modules import compute_upgrade_order
from tablelift.reports.views import find_unknown_fields
from tablelift.schema import (
    FIELDS,
    MODULE_DEPENDENCIES,
    MODULES,
    REGISTRY,
    VIEW_TABLES,
    VIEWS,
)
from tablelift.sources.snapshots import load_tables, open_input


def module_upgrade_order(spark: SparkSession, source: str) -> DataFrame:
    """Return each installed module's upgrade wave, or the reason it cannot be upgraded."""
    return compute_upgrade_order(
        load_tables(spark, source, MODULES, MODULE_DEPENDENCIES)
    )


def alter_fields(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Commit a release's field changes and matching view updates; return the fields and views."""
    state = commit(spark, source, [fields.alter_fields], output).state
    result_df = state[FIELDS].select(
        F.lit(FIELDS).alias("table_name"), "id", "name", "ttype"
    )
    for table in VIEW_TABLES:
        views_df = state[table].select(
            F.lit(table).alias("table_name"), "id", "arch_db"
        )
        result_df = result_df.unionByName(views_df, allowMissingColumns=True)
    return result_df


def unknown_view_fields(spark: SparkSession, source: str) -> DataFrame:
    """Return fields referenced by a view but missing from its model, to show what needs porting."""
    return find_unknown_fields(load_tables(spark, source, FIELDS, *VIEW_TABLES))


def restore_blanked_views(
    spark: SparkSession,
    source: str,
    earlier: str,
    ported: Collection[str],
    output: str | None = None,
) -> DataFrame:
    """Restore blanked views of `ported` modules from `earlier`, commit, and return all views.

    `earlier` is the export or run output that was the input to the blanking step.
    """
    before_blanking = open_input(
        spark, earlier, [VIEWS, REGISTRY, MODULES], carry_others=False
    )
    state = commit(
        spark, source, [restore_views(before_blanking, ported)], output
    ).state
    result_df = state[VIEWS].join(state[VIEW_RESTORATIONS], "id", "left")
    return result_df.fillna({"outcome": "not_blanked"})
