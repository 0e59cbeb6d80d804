"""Jobs for UI views and their inheritance hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelift.jobs.running import commit, resolve_output_folder, preview_step
from tablelift.operators.ids import get_max_id
from tablelift.ownership import get_registry_entries
from tablelift.plans import shipped_views
from tablelift.reports import views
from tablelift.reports.overview import original_id
from tablelift.schema import MODULES, REGISTRY, VIEW_MODEL, VIEWS
from tablelift.sources.export import write_export
from tablelift.sources.snapshots import load_tables


def patch_views(spark: SparkSession, source: str) -> DataFrame:
    """Return all views, each updated with its latest staged body if it has one."""
    return preview_step(spark, source, shipped_views.patch_views)[VIEWS]


def load_staged_views(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the staged views, register the new ones, commit, and return all views."""
    run = commit(spark, source, [shipped_views.load_staged_views], output)
    is_new = F.col("id") > get_max_id(run.origin[REGISTRY])
    new_entries = get_registry_entries(run.state, VIEW_MODEL).filter(is_new)
    views_df = run.state[VIEWS].select(
        "id", original_id(run.origin[VIEWS]).alias("old_id"), "name", "arch_db"
    )
    return views_df.join(
        new_entries.selectExpr("res_id AS id", "module AS new_module"), "id", "left"
    )


def unported_module_report(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the impact of blanking on each unported module, to help prioritize porting."""
    return views.summarize_unported_modules(
        load_tables(spark, source, MODULES, REGISTRY, VIEWS)
    )


def blanked_view_descendants(spark: SparkSession, source: str) -> DataFrame:
    """Return non-blanked views that inherit, at any depth, from a view the migration blanks."""
    return views.find_blanked_view_descendants(
        load_tables(spark, source, VIEWS, REGISTRY, MODULES)
    )


def view_load_order(spark: SparkSession, source: str) -> DataFrame:
    """Return each view's depth in parent-first load order, or the reason it cannot be loaded."""
    return views.compute_load_order(load_tables(spark, source, VIEWS))


def rehearsal_sample(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Export a sample of the views with their ancestors and registry rows, for quick trial runs.

    Returns every view with its sampling status and registry row count.
    """
    database = load_tables(spark, source, VIEWS, REGISTRY)
    sample_df = views.sample_view_ids(database, share, seed)
    write_export(
        views.filter_database_to_views(database, sample_df.filter("kept")),
        resolve_output_folder(spark, output),
    )
    entries_by_view = get_registry_entries(database, VIEW_MODEL).groupBy(
        F.col("res_id").alias("id")
    )
    entry_counts = entries_by_view.agg(F.count("*").alias("entry_count"))
    return sample_df.join(entry_counts, "id", "left").fillna({"entry_count": 0})
