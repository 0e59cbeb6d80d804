"""Lookups for module states and the records owned by modules in a given state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelift.database import Database
from tablelift.operators.joins import flag_matching, join_on_keys
from tablelift.operators.mutations import delete
from tablelift.schema import MODULES, REGISTRY, VIEW_MODEL, VIEWS
from tablelift.workspace import materialize

INSTALLED = "installed"
UNINSTALLED = "uninstalled"
# States of modules that the upgrade has not processed yet.
PENDING_STATES = ("to install", "to upgrade")


def get_module_states(database: Database) -> DataFrame:
    """Return the `state` of each `module`."""
    return database[MODULES].select(F.col("name").alias("module"), "state")


def get_registry_entries(database: Database, *models: str) -> DataFrame:
    """Return the registry entries that reference records of the given models."""
    return database[REGISTRY].filter(F.col("model").isin(*models))


def replace_registry_entries(
    database: Database, models: Sequence[str], entries: DataFrame
) -> DataFrame:
    """Return the registry with the entries for `models` replaced, without shuffling other rows."""
    return delete(database[REGISTRY], F.col("model").isin(*models)).unionByName(entries)


def get_owned_records(entries: DataFrame, modules: DataFrame) -> DataFrame:
    """Return the record `id` and `module` of each registry entry owned by one of `modules`."""
    owned_entries = join_on_keys(
        entries, modules.select("module"), ["module"], "left_semi"
    )
    return owned_entries.select(F.col("res_id").alias("id"), "module")


def get_unported_view_owners(database: Database) -> DataFrame:
    """Return the view `id` and `module` for each view owner that is not installed.

    Owners that are unknown or have a null state are ignored.
    """
    unported_modules = get_module_states(database).filter(F.col("state") != INSTALLED)
    return get_owned_records(
        get_registry_entries(database, VIEW_MODEL), unported_modules
    )


def get_unported_view_ids(database: Database) -> DataFrame:
    """Return the `id` column of `get_unported_view_owners`."""
    return get_unported_view_owners(database).select("id")


def build_marked_view_tree(database: Database, ids: DataFrame) -> DataFrame:
    """Build the view inheritance tree for `find_nearest_marked_ancestors`, with `ids` marked."""
    tree = database[VIEWS].select("id", F.col("inherit_id").alias("parent_id"))
    return materialize(flag_matching(tree, ids, ["id"], "marked", hot_keys=False))
