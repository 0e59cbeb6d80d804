"""Ancestor traversal for parent-child hierarchies of any depth, such as view inheritance.

Both traversals use pointer jumping: each row replaces its pointer with that of the row it points
to. The number of iterations is logarithmic in the depth, and the state stays at one row per node.
Missing parents and cycles are allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelift.operators.joins import flag_matching, join_on_keys
from tablelift.operators.mutations import union_all
from tablelift.workspace import materialize_with_aggregates

# All jumps in an iteration reuse a single shuffle of the lookup table.
_JUMPS_PER_PASS = 3


def find_nearest_marked_ancestors(nodes: DataFrame) -> DataFrame:
    """Find each node's nearest marked ancestor, which may be the node itself.

    `nodes` has a unique `id`, a `parent_id` and a boolean `marked`. The result has one row per
    node. Its `outcome` is `marked`, `root` (no marked ancestor), `missing_parent` or `loop`. For
    the first two, `top_id` is the node where the traversal stopped and `hops` the distance to it.
    """
    outcome = F.when(F.col("marked"), "marked").when(
        F.col("parent_id").isNull(), "root"
    )
    active_paths = all_paths = nodes.select(
        "id",
        outcome.alias("outcome"),
        F.when(outcome.isNull(), F.col("parent_id"))
        .otherwise(F.col("id"))
        .alias("top_id"),
        outcome.isNull().cast("bigint").alias("hops"),
    )
    finished_dfs = []
    prev_n_active = None
    while True:
        for _ in range(_JUMPS_PER_PASS):
            active_paths = _jump_pointers(active_paths, all_paths)
        extended, n_active = materialize_with_aggregates(
            active_paths, F.count_if(F.col("outcome").isNull())
        )
        all_paths = union_all([*finished_dfs, extended])
        # If any active path can terminate, the shortest such path does so in the next iteration.
        # An unchanged count therefore means that all remaining paths lead into cycles.
        if n_active in (0, prev_n_active):
            break
        finished_dfs.append(extended.filter("outcome IS NOT NULL"))
        active_paths = extended.filter("outcome IS NULL")
        prev_n_active = n_active

    is_resolved = F.col("outcome").isin("marked", "root")
    return all_paths.select(
        "id",
        F.coalesce("outcome", F.lit("loop")).alias("outcome"),
        F.when(is_resolved, F.col("top_id")).alias("top_id"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
    )


def mark_ancestors(nodes: DataFrame) -> DataFrame:
    """Propagate the `marked` flag to all ancestors and return `id` and `marked`.

    See `find_nearest_marked_ancestors` for the schema of `nodes`.
    """
    pointers = nodes.selectExpr("id", "parent_id AS top_id", "marked")
    ancestor_dfs = []
    newly_marked = True
    # While any ancestor is unmarked, the next iteration marks a node below it that still has a
    # pointer, so it is safe to stop once an iteration marks nothing new.
    while newly_marked:
        # Drop nodes whose pointer has moved past the root, so the table shrinks each iteration.
        pointers = pointers.filter("top_id IS NOT NULL")
        ancestor_dfs.append(pointers.filter("marked").selectExpr("top_id AS id"))
        flagged = flag_matching(
            pointers, ancestor_dfs[-1], ["id"], "reached", hot_keys=False
        )
        next_pointers = pointers.selectExpr("id AS top_id", "top_id AS next_id")
        pointers, newly_marked = materialize_with_aggregates(
            join_on_keys(flagged, next_pointers, ["top_id"], "left").selectExpr(
                "id",
                "next_id AS top_id",
                "marked OR reached AS marked",
                "reached AND NOT marked AS newly_marked",
            ),
            F.count_if("newly_marked"),
        )
    flagged = flag_matching(
        nodes, union_all(ancestor_dfs), ["id"], "reached", hot_keys=False
    )
    return flagged.selectExpr("id", "marked OR reached AS marked")


def _jump_pointers(paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each active path with the path that starts at its current `top_id`."""
    # Finished paths join on their own id to avoid skew; otherwise a whole tree would share its
    # root as the join key.
    paths = paths.selectExpr("*", "if(outcome IS NULL, top_id, id) AS at")
    next_paths = all_paths.selectExpr(
        "id AS at", "struct(outcome, top_id, hops) AS onward"
    )
    return join_on_keys(paths, next_paths, ["at"], "left").selectExpr(
        "id",
        "coalesce(outcome, if(onward IS NULL, 'missing_parent', onward.outcome)) AS outcome",
        "if(outcome IS NULL, onward.top_id, top_id) AS top_id",
        "if(outcome IS NULL, hops + onward.hops, hops) AS hops",
    )
