"""Cleanup and rename jobs that span multiple tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelift.database import resolve_view_dependencies
from tablelift.jobs.running import commit, example_defaults, preview_step
from tablelift.operators.diff import diff_row_counts
from tablelift.operators.mutations import union_all
from tablelift.plans import repairs
from tablelift.plans.pre import RETIRED_TABLES, purge_deprecated
from tablelift.plans.step import Step
from tablelift.reports.changes import summarize_object_outcomes
from tablelift.reports.overview import build_overview
from tablelift.schema import DEFAULTS, FIELDS, REGISTRY
from tablelift.sources.snapshots import load_tables, open_input

MODEL_RENAMES = {
    "contact.card": "party.card",
    "goods.measure": "goods.article",
    "goods.article": "goods.ware",
    "staff.absence": "staff.leave",
}

# Models whose tables are included in an export.
EXPORTED_MODELS = (
    "ir.ui.view",
    "ir.model.fields",
    "res.users",
    "uom.uom",
    "hr.leave.type",
    "crm.tracking.campaign",
)

# Exports do not include SQL view definitions, so they are declared here.
DATABASE_VIEWS = {
    "campaign_names": "SELECT id, name FROM {crm_tracking_campaign}",
    "campaign_refs": """
        SELECT entry.module, entry.name, campaign.name AS campaign
        FROM {campaign_names} AS campaign
        JOIN {ir_model_data} AS entry
          ON entry.model = 'crm.tracking.campaign' AND entry.res_id = campaign.id
    """,
    "group_refs": "SELECT * FROM {ir_model_data} WHERE model = 'res.groups'",
    "active_users": "SELECT * FROM {res_users} WHERE active",
}


@example_defaults("renames")
def rename_models(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    renames: Mapping[str, str] = MODEL_RENAMES,
) -> DataFrame:
    """Commit model renames to the registry, fields and views, and return each row's model names."""
    state = commit(spark, source, [repairs.rename_models(renames)], output).state
    table_dfs = []
    for table in repairs.MODEL_COLUMNS:
        relation = (
            F.col("relation") if table == FIELDS else F.lit(None).alias("relation")
        )
        table_dfs.append(
            state[table].select(
                F.lit(table).alias("table_name"), "id", "model", relation
            )
        )
    return union_all(table_dfs)


@example_defaults("renames")
def keyless_table_diff(
    spark: SparkSession, source: str, renames: Mapping[str, str] = MODEL_RENAMES
) -> DataFrame:
    """Diff the registry before and after the purge and renames, matching on content, not IDs."""
    before = load_tables(spark, source, REGISTRY)
    after = repairs.rename_models(renames, [REGISTRY])(purge_deprecated(before))
    columns = ["module", "name", "model", "res_id"]
    return diff_row_counts(
        before[REGISTRY].select(*columns), after[REGISTRY].select(*columns)
    )


def merge_duplicate_fields(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Commit deduplicated fields, and return field, default and registry IDs and references."""
    return _get_ids_after_step(spark, source, repairs.merge_duplicate_fields, output)


def purge_uninstalled_views(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Commit the deletion of uninstalled modules' views and their descendants; return the rest."""
    return _get_ids_after_step(spark, source, repairs.purge_uninstalled_views, output)


def purge_orphan_registry(
    spark: SparkSession, source: str, models: Sequence[str] = EXPORTED_MODELS
) -> DataFrame:
    """Return the registry without the entries for `models` whose record no longer exists."""
    return preview_step(spark, source, repairs.purge_orphan_entries(models))[REGISTRY]


def purge_dangling_defaults(spark: SparkSession, source: str) -> DataFrame:
    """Return the defaults without the rows that would violate foreign key constraints."""
    return preview_step(spark, source, repairs.purge_dangling_defaults)[DEFAULTS]


def drop_tables_cascade(
    spark: SparkSession,
    source: str,
    tables: Sequence[str] = RETIRED_TABLES,
    views: Mapping[str, str] = DATABASE_VIEWS,
) -> DataFrame:
    """Drop tables and their dependent database views, and return the outcome for each object."""
    base_tables = [
        name for name in resolve_view_dependencies(views, views) if name not in views
    ]
    before = open_input(spark, source, base_tables, tables).database.with_views(views)
    return summarize_object_outcomes(
        before, before.drop(tables), [*tables, *base_tables, *views]
    )


def _get_ids_after_step(
    spark: SparkSession, source: str, step: Step, output: str | None
) -> DataFrame:
    state = commit(spark, source, [step], output).state
    return build_overview(state, tables=step.changes).selectExpr(
        "table_name", "row_id AS id", "ref_id"
    )
