"""Upgrade order of installed modules, derived from their dependency graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelift.database import Database
from tablelift.operators.joins import flag_matching, join_on_keys
from tablelift.operators.reachability import (
    find_longest_paths,
    reverse_edges,
    transitive_closure,
)
from tablelift.ownership import INSTALLED
from tablelift.schema import MODULE_DEPENDENCIES, MODULES
from tablelift.workspace import materialize


def compute_upgrade_order(database: Database) -> DataFrame:
    """Return each installed module's `status`, with its upgrade `wave` or `blocked_by` dependency.

    A module is `blocked` if any direct or transitive dependency is unknown or not installed;
    `blocked_by` is the first such name in sort order. Otherwise its status is `loop` if its
    dependencies contain a cycle. The rest are `ready`, each one wave after its last dependency.
    """
    modules = database[MODULES]
    deps = (
        database[MODULE_DEPENDENCIES]
        .selectExpr("module_id AS source", "name")
        .dropna()
        .distinct()
    )
    module_lookup = modules.selectExpr("name", "id AS target", "state")
    deps = materialize(join_on_keys(deps, module_lookup, ["name"], "left"))
    edges = deps.select("source", "target").dropna()
    self_loops = modules.selectExpr("id AS source", "id AS target")
    closure = transitive_closure(edges).drop("hops").union(self_loops)

    unmet_deps = deps.filter(~F.col("state").eqNullSafe(INSTALLED)).select(
        "source", "name"
    )
    cycle_nodes = edges.join(
        reverse_edges(closure), ["source", "target"], "left_semi"
    ).select("source")
    blockers = unmet_deps.unionByName(cycle_nodes, allowMissingColumns=True)
    blockers = blockers.groupBy(F.col("source").alias("target")).agg(
        F.min("name").alias("name")
    )
    blocked = join_on_keys(closure, blockers, ["target"]).groupBy(
        F.col("source").alias("id")
    )
    blocked = materialize(blocked.agg(F.min("name").alias("blocked_by")))

    unblocked_edges = join_on_keys(
        edges, blocked.selectExpr("id AS source"), ["source"], "left_anti"
    )
    waves = find_longest_paths(unblocked_edges).selectExpr("source AS id", "hops")
    installed = modules.filter(F.col("state") == INSTALLED).select("id", "name")
    installed = flag_matching(installed, blocked, ["id"], "is_held_up", hot_keys=False)
    status = F.when(F.col("blocked_by").isNotNull(), "blocked").when(
        F.col("is_held_up"), "loop"
    )
    wave = F.when(~F.col("is_held_up"), F.coalesce("hops", F.lit(0))).alias("wave")
    result = installed.join(blocked, "id", "left").join(waves, "id", "left")
    result = result.withColumn("status", status.otherwise("ready"))
    return result.select("id", "name", "status", wave, "blocked_by")
