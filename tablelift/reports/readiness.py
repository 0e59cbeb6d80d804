"""Read-only checks to run before migrating a database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelift.database import Database
from tablelift.functions.literals import create_literal_df
from tablelift.operators.joins import join_on_keys
from tablelift.operators.mutations import union_all
from tablelift.ownership import PENDING_STATES, get_registry_entries, get_module_states
from tablelift.plans.post import LEAVE_UNIT, PANEL_POSITION
from tablelift.plans.pre import HELPER_MODULES, RETIRED_MODELS
from tablelift.plans.statements import GROUPS, get_group_entries, get_wizard_defaults
from tablelift.schema import LEAVE_TYPES, MODULES, REGISTRY, USERS, VIEW_MODEL

BLOCKING_FINDINGS = ("missing_group", "stray_default")


def check_pending_work(database: Database) -> DataFrame:
    """Return one row per step condition: its `probe` name and whether a match was `found`."""
    modules = database[MODULES]
    defaults = get_wizard_defaults(database)
    has_other_unit = ~F.col("request_unit").eqNullSafe(LEAVE_UNIT)
    probes = {
        **{name: modules.filter(F.col("name") == name) for name in HELPER_MODULES},
        "pending_modules": modules.filter(F.col("state").isin(*PENDING_STATES)),
        "retired_entries": get_registry_entries(database, *RETIRED_MODELS),
        "wizard_defaults": defaults,
        "stray_defaults": defaults.filter("setting IS NULL"),
        "other_positions": database[USERS].filter(
            F.col("chatter_position") != PANEL_POSITION
        ),
        "other_leave_units": database[LEAVE_TYPES].filter(has_other_unit),
    }
    # EXISTS subqueries let the probes run concurrently and short-circuit on the first match.
    probe_results = [
        F.struct(F.lit(name).alias("probe"), df.exists().alias("found"))
        for name, df in probes.items()
    ]
    single_row_df = database.spark.range(1, numPartitions=1)
    return single_row_df.select(F.array(*probe_results).alias("answers")).select(
        F.inline("answers")
    )


def run_preflight_checks(database: Database) -> DataFrame:
    """Report issues that would stop the migration (`blocking`) and rows its steps would skip."""
    groups = create_literal_df(
        database.spark,
        [group._asdict() for group in GROUPS],
        "module string, name string",
    ).join(get_group_entries(database), ["module", "name"], "left")
    group_finding = F.when(F.col("lowest_id").isNull(), "missing_group").when(
        F.col("lowest_id") != F.col("highest_id"), "ambiguous_group"
    )
    flagged_groups = groups.filter(group_finding.isNotNull()).withColumn(
        "id", F.lit(None)
    )
    known_states = get_module_states(database).filter("state IS NOT NULL")
    unmatched_views = join_on_keys(
        get_registry_entries(database, VIEW_MODEL),
        known_states,
        ["module"],
        "left_anti",
    )
    return union_all(
        [
            _build_findings(group_finding, flagged_groups, "name"),
            _build_findings(
                "stray_default",
                get_wizard_defaults(database).filter("setting IS NULL"),
                "name",
            ),
            _build_findings(
                "untyped_entry", database[REGISTRY].filter("model IS NULL"), "module"
            ),
            _build_findings("unjudged_view", unmatched_views, "module"),
            _build_findings(
                "null_position",
                database[USERS].filter("chatter_position IS NULL"),
                "login",
            ),
        ]
    )


def passes_preflight(findings: DataFrame) -> bool:
    """Return whether the result of `run_preflight_checks` has no blocking findings."""
    return findings.filter("blocking").isEmpty()


def _build_findings(finding: str | Column, df: DataFrame, detail_col: str) -> DataFrame:
    return df.select(
        F.lit(finding).alias("finding"),
        F.col("id").cast("bigint").alias("row_id"),
        F.col(detail_col).alias("detail"),
        F.lit(finding).isin(*BLOCKING_FINDINGS).alias("blocking"),
    )
