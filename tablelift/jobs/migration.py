"""Jobs for end-to-end migrations, dry runs and migration logs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelift.jobs.running import commit, example_defaults
from tablelift.operators.diff import summarize_table_changes
from tablelift.operators.mutations import union_all
from tablelift.plans import post
from tablelift.plans.journal import read_journal
from tablelift.plans.migration import migration_steps
from tablelift.plans.pre import PRE_STEPS
from tablelift.plans.releases import Release
from tablelift.plans.shipped_views import VIEW_PATCHES
from tablelift.plans.step import Step, combine_steps
from tablelift.reports.changes import build_change_log, summarize_module_changes
from tablelift.reports.overview import build_overview
from tablelift.schema import (
    LEAVE_TYPES,
    MODULES,
    REGISTRY,
    UNITS_OF_MEASURE,
    USERS,
    VIEWS,
)
from tablelift.workspace import create_scratch_folder

VERSIONS = ("10.0", "11.0", "12.0")

NEXT_RELEASE = Release(
    "12.0",
    renamed_fields={"caption": "title", "sort_rank": "sequence"},
    renamed_types={"text": "char"},
    renamed_tags={"tree": "list"},
)

_PREFERENCE_COLUMNS = {
    USERS: "chatter_position",
    UNITS_OF_MEASURE: "name",
    LEAVE_TYPES: "request_unit",
}


def migrate_database(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    versions: Sequence[str | Step] = (),
) -> DataFrame:
    """Run the pre-migration, `versions` and post-migration steps, and return an overview."""
    run = commit(spark, source, migration_steps(versions), output)
    return build_overview(run.state, run.origin)


def pre_migration(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the pre-migration steps and return an overview of the modules and registry."""
    run = commit(spark, source, PRE_STEPS, output)
    return build_overview(run.state, run.origin, [MODULES, REGISTRY])


def post_migration(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the post-migration steps on an upgraded database and return an overview."""
    run = commit(spark, source, post.POST_STEPS, output)
    return build_overview(run.state, run.origin)


def migrate_through_versions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    versions: Sequence[str] = VERSIONS,
) -> DataFrame:
    """Migrate through `versions` and return each view's body and the last version to patch it."""
    state = commit(spark, source, migration_steps(versions), output).state
    view_bodies = state[VIEWS].select("id", "arch_db")
    if VIEW_PATCHES not in state:
        return view_bodies.withColumn("patched_by", F.lit(None).cast("string"))
    return view_bodies.join(state[VIEW_PATCHES], "id", "left")


def migration_step_log(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    versions: Sequence[str | Step] = (),
) -> DataFrame:
    """Migrate and return the journal, with each step's status and changed row counts per table."""
    run = commit(spark, source, migration_steps(versions), output, count_changes=True)
    return read_journal(spark, run.store.folder.uri).drop("error")


def migration_rehearsal(
    spark: SparkSession, source: str, versions: Sequence[str | Step] = ()
) -> DataFrame:
    """Dry-run the migration in a scratch folder and return change counts per table."""
    run = commit(
        spark, source, migration_steps(versions), create_scratch_folder(spark).uri
    )
    return summarize_table_changes(run.origin, run.state)


def migration_change_log(
    spark: SparkSession, source: str, versions: Sequence[str | Step] = ()
) -> DataFrame:
    """Dry-run the migration in a scratch folder and return every changed row and value."""
    run = commit(
        spark, source, migration_steps(versions), create_scratch_folder(spark).uri
    )
    return build_change_log(run.origin, run.state)


@example_defaults("release")
def upgrade_all_modules(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    release: Release | Mapping[str, Any] = NEXT_RELEASE,
) -> DataFrame:
    """Migrate with `release` between the pre and post steps, and return its changes per module."""
    store = commit(spark, source, migration_steps([Release.of(release)]), output).store
    before, after = (store.read(len(PRE_STEPS) + offset).database for offset in (0, 1))
    return summarize_module_changes(before, after)


def snapshot_publish(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Restore the three preferences in two commits and return their values in every snapshot."""
    restore_units_step = combine_steps(
        "restore_units", post.rename_unit, post.set_leave_unit
    )
    store = commit(
        spark, source, [post.normalize_user_preference, restore_units_step], output
    ).store
    snapshots = [store.read(number) for number in range(len(store.commit_files()))]
    return union_all(
        snapshot.database[table].select(
            F.lit(snapshot.number).alias("snapshot_no"),
            F.lit(table).alias("table_name"),
            "id",
            F.col(column).alias("value"),
        )
        for snapshot in snapshots
        for table, column in _PREFERENCE_COLUMNS.items()
    )
