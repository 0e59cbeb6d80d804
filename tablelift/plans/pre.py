"""Pre-upgrade migration steps."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablelift.database import Database
from tablelift.functions.literals import create_literal_df
from tablelift.operators.ids import get_max_id
from tablelift.operators.mutations import delete
from tablelift.operators.upserts import insert_if_absent
from tablelift.plans.step import step
from tablelift.schema import MODULES, REGISTRY, table_of

# Modules to install during the upgrade.
HELPER_MODULES = (
    "database_cleanup",
    "base_technical_features",
    "account_financial_report",
)

# Models of the campaign tracking feature, which was removed in the new version.
RETIRED_MODELS = ("crm.tracking.campaign", "crm.tracking.medium", "crm.tracking.source")
RETIRED_TABLES = tuple(table_of(model) for model in RETIRED_MODELS)


@step(changes=[MODULES])
def seed_modules(database: Database) -> Database:
    """Queue the helper modules for installation. Modules that already exist keep their state."""
    modules = database[MODULES]
    seed_rows = [
        {"id": i, "name": name} for i, name in enumerate(sorted(HELPER_MODULES), 1)
    ]
    seeds = create_literal_df(
        database.spark, seed_rows, "id bigint, name string"
    ).withColumns(
        {"id": get_max_id(modules) + F.col("id"), "state": F.lit("to install")}
    )
    seeded = insert_if_absent(modules, seeds, ["name"], assume_unique=True)
    return database.with_tables({MODULES: seeded})


@step(changes=[REGISTRY], drops=RETIRED_TABLES)
def purge_deprecated(database: Database) -> Database:
    """Delete the retired models from the registry and drop their tables and dependent views."""
    registry = delete(database[REGISTRY], F.col("model").isin(*RETIRED_MODELS))
    return database.with_tables({REGISTRY: registry}).drop(RETIRED_TABLES)


PRE_STEPS = (seed_modules, purge_deprecated)
