"""Standalone jobs for the eight built-in steps, each returning the table it modifies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelift.jobs.running import commit, preview_step
from tablelift.plans import post, pre, statements
from tablelift.reports.overview import build_links_and_defaults_overview
from tablelift.schema import (
    LEAVE_TYPES,
    MODULES,
    REGISTRY,
    UNITS_OF_MEASURE,
    USERS,
    VIEWS,
)


def seed_modules(spark: SparkSession, source: str) -> DataFrame:
    """Return the modules, with any missing helper modules queued for installation."""
    return preview_step(spark, source, pre.seed_modules)[MODULES]


def purge_deprecated(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Commit the removal of deprecated registry entries and tables, and return the registry."""
    return commit(spark, source, [pre.purge_deprecated], output).state[REGISTRY]


def blank_unported_views(spark: SparkSession, source: str) -> DataFrame:
    """Return the views, with an empty body for those owned by a module that is not installed."""
    return preview_step(spark, source, post.blank_unported_views)[VIEWS]


def settle_module_states(spark: SparkSession, source: str) -> DataFrame:
    """Return the modules, with those pending installation or upgrade marked as installed."""
    return preview_step(spark, source, post.settle_module_states)[MODULES]


def configure_statements(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Atomically commit the statement links and defaults, and return an overview of both tables."""
    run = commit(spark, source, [statements.configure_statements], output)
    return build_links_and_defaults_overview(run.state, run.origin)


def normalize_user_preference(spark: SparkSession, source: str) -> DataFrame:
    """Return the users, with the chatter panel moved to the side wherever a position is set."""
    return preview_step(spark, source, post.normalize_user_preference)[USERS]


def rename_unit(spark: SparkSession, source: str) -> DataFrame:
    """Return the units of measure, with the base unit's previous name restored."""
    return preview_step(spark, source, post.rename_unit)[UNITS_OF_MEASURE]


def set_leave_unit(spark: SparkSession, source: str) -> DataFrame:
    """Return the leave types, with every request unit set to hours."""
    return preview_step(spark, source, post.set_leave_unit)[LEAVE_TYPES]
