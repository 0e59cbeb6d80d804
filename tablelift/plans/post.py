"""Post-upgrade migration steps."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablelift.database import Database
from tablelift.operators.mutations import update, update_from
from tablelift.ownership import INSTALLED, PENDING_STATES, get_unported_view_ids
from tablelift.plans.statements import configure_statements
from tablelift.plans.step import step
from tablelift.schema import (
    LEAVE_TYPES,
    MODULES,
    REGISTRY,
    UNITS_OF_MEASURE,
    USERS,
    VIEWS,
)
from tablelift.workspace import materialize

# A no-op view body that leaves the parent view unchanged.
BLANK_BODY = "<data/>"

# Preferences that the upgrade resets and these steps restore.
PANEL_POSITION = "sided"
BASIC_UNIT_ID = 1
BASIC_UNIT_NAME = "PCE"
LEAVE_UNIT = "hour"


@step(changes=[VIEWS], reads=[REGISTRY, MODULES])
def blank_unported_views(database: Database) -> Database:
    """Blank the views of modules that are not installed, so they cannot break upgraded screens."""
    # Materialize so Spark knows the id set is small and can broadcast it, not shuffle view bodies.
    unported_ids = materialize(get_unported_view_ids(database).distinct())
    updates = unported_ids.withColumn("arch_db", F.lit(BLANK_BODY))
    views = update_from(
        database[VIEWS], updates, ["id"], assume_unique=True, hot_keys=False
    )
    return database.with_tables({VIEWS: views})


@step(changes=[MODULES])
def settle_module_states(database: Database) -> Database:
    """Mark pending modules as installed, so that updating one module does not trigger them all."""
    modules = update(
        database[MODULES], {"state": INSTALLED}, F.col("state").isin(*PENDING_STATES)
    )
    return database.with_tables({MODULES: modules})


@step(changes=[USERS])
def normalize_user_preference(database: Database) -> Database:
    """Move the message panel to the side for all users with a non-null position."""
    needs_update = F.col("chatter_position") != PANEL_POSITION
    users = update(database[USERS], {"chatter_position": PANEL_POSITION}, needs_update)
    return database.with_tables({USERS: users})


@step(changes=[UNITS_OF_MEASURE])
def rename_unit(database: Database) -> Database:
    """Restore the pre-upgrade name of the basic unit of measure."""
    units = update(
        database[UNITS_OF_MEASURE],
        {"name": BASIC_UNIT_NAME},
        F.col("id") == BASIC_UNIT_ID,
    )
    return database.with_tables({UNITS_OF_MEASURE: units})


@step(changes=[LEAVE_TYPES])
def set_leave_unit(database: Database) -> Database:
    """Set the request unit of every leave type to hours."""
    leave_types = update(database[LEAVE_TYPES], {"request_unit": LEAVE_UNIT})
    return database.with_tables({LEAVE_TYPES: leave_types})


# `blank_unported_views` must run first: it reads states that `settle_module_states` overwrites.
POST_STEPS = (
    blank_unported_views,
    settle_module_states,
    configure_statements,
    normalize_user_preference,
    rename_unit,
    set_leave_unit,
)
