"""Reports on direct and transitive implications between access groups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablelift.database import Database
from tablelift.functions.literals import create_literal_df
from tablelift.operators.cycles import find_cycles
from tablelift.operators.reachability import (
    find_newly_connected_pairs,
    transitive_closure,
)
from tablelift.plans.statements import (
    GROUPS,
    INVOICING_GROUP,
    STATEMENT_GROUPS,
    get_group_ids,
)
from tablelift.schema import GROUP_LINKS


def find_implied_groups(database: Database) -> DataFrame:
    """Return each group `hid` transitively implied by another group `gid`, with minimum `hops`."""
    return transitive_closure(_links(database)).selectExpr(
        "source AS gid", "target AS hid", "hops"
    )


def find_group_cycles(database: Database) -> DataFrame:
    """Return the groups that imply themselves, each with its cycle's lowest id and size."""
    return find_cycles(_links(database)).withColumnRenamed("node", "group_id")


def find_access_gained_by_statements(database: Database) -> DataFrame:
    """Return the (`gid`, `gained_id`) pairs newly implied by the links the statement step adds.

    The result is empty if any of that step's groups is unresolved, since it then adds no links.
    """
    group_ids = get_group_ids(database)
    if len(group_ids) < len(GROUPS):
        return create_literal_df(
            database.spark, [], "gid bigint, gained_id bigint, hops int"
        )
    implied_ids = [group_ids[group] for group in STATEMENT_GROUPS]
    new_pairs = find_newly_connected_pairs(
        _links(database), group_ids[INVOICING_GROUP], implied_ids
    )
    return new_pairs.selectExpr("source AS gid", "target AS gained_id", "hops")


def _links(database: Database) -> DataFrame:
    return database[GROUP_LINKS].selectExpr("gid AS source", "hid AS target")
