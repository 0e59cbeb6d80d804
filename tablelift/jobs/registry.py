"""Jobs for the registry of symbolic names."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelift.jobs.running import example_defaults
from tablelift.operators import ids, mutations, references
from tablelift.operators.joins import anti_join
from tablelift.operators.references import SYMBOLIC_NAME_KEY
from tablelift.reports.registry import (
    TITLE_COLUMNS,
    predict_models,
    get_record_owners,
    suggest_names,
)
from tablelift.schema import FIELD_MODEL, MODULES, REGISTRY, STAGED_RECORDS, table_of
from tablelift.sources.snapshots import load_tables

log = logging.getLogger(__name__)

# The last two values show that quotes are treated literally and cannot cause SQL injection.
LOOKUP_MODULES = ("account", "partner_statement", "d'orvan_tools", "x' OR '1'='1")


@example_defaults("modules")
def registry_lookup(
    spark: SparkSession,
    source: str,
    modules: Sequence[str] = LOOKUP_MODULES,
    excluded_model: str = FIELD_MODEL,
) -> DataFrame:
    """Return the registry rows for `modules` whose model is neither null nor `excluded_model`."""
    registry = load_tables(spark, source, REGISTRY)[REGISTRY]
    condition = F.col("module").isin(list(modules)) & (F.col("model") != excluded_model)
    return registry.filter(condition).select("id", "module", "name", "model", "res_id")


def record_owners(spark: SparkSession, source: str) -> DataFrame:
    """Return the module that owns each record by joining registry rows to their model's table."""
    return get_record_owners(
        load_tables(spark, source, REGISTRY, MODULES, *map(table_of, TITLE_COLUMNS))
    )


def first_match(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the registry, keeping the row that each symbolic name resolves to."""
    return references.first_match(load_tables(spark, source, REGISTRY)[REGISTRY])


def resolve_refs(spark: SparkSession, source: str, strict: bool = False) -> DataFrame:
    """Resolve each staged symbolic name to a record ID. Unknown names raise if `strict`."""
    database = load_tables(spark, source, STAGED_RECORDS, REGISTRY)
    refs = database[STAGED_RECORDS].select("record_id", *SYMBOLIC_NAME_KEY).distinct()
    return references.resolve_refs(refs, database[REGISTRY], strict=strict)


def suggest_missing_refs(
    spark: SparkSession, source: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest registered name for each staged name missing from the registry."""
    database = load_tables(spark, source, STAGED_RECORDS, REGISTRY)
    return suggest_names(database[STAGED_RECORDS], database[REGISTRY], max_distance)


def assign_ids(spark: SparkSession, source: str) -> DataFrame:
    """Assign sequential IDs to unregistered staged names, starting after the registry's max ID."""
    database = load_tables(spark, source, STAGED_RECORDS, REGISTRY)
    key_columns = ["module", "name"]
    staged_names = database[STAGED_RECORDS].select(*key_columns).dropna().distinct()
    new_names = anti_join(staged_names, database[REGISTRY], key_columns, hot_keys=False)
    return ids.assign_ids(new_names, ids.get_max_id(database[REGISTRY]), key_columns)


@example_defaults("modules", "into")
def move_entries(
    spark: SparkSession,
    source: str,
    modules: Sequence[str] = ("velmor_stock", "__imported__"),
    into: str = "bedrock",
) -> DataFrame:
    """Return the registry with the entries of `modules` reassigned to the `into` module.

    Each moved name is prefixed with its old module and flagged `noupdate` so upgrades skip it.
    """
    assignments = {
        "module": into,
        "name": F.concat("module", F.lit("_"), "name"),
        "noupdate": True,
    }
    registry = load_tables(spark, source, REGISTRY)[REGISTRY]
    return mutations.update(registry, assignments, F.col("module").isin(list(modules)))


def unlock_shipped_entries(spark: SparkSession, source: str) -> DataFrame:
    """Return the registry with `noupdate` cleared on every entry that matches a staged record."""
    database = load_tables(spark, source, REGISTRY, STAGED_RECORDS)
    return mutations.update_matching(
        database[REGISTRY],
        database[STAGED_RECORDS],
        SYMBOLIC_NAME_KEY,
        {"noupdate": False},
    )


def infer_registry_model(
    spark: SparkSession, source: str, hold_out_every: int = 5
) -> DataFrame:
    """Predict `model` for rows where it is null, which the purge and view blanking steps miss.

    Rows whose ID is a multiple of `hold_out_every` are held out from training and also predicted.
    The holdout accuracy is logged.
    """
    registry = load_tables(spark, source, REGISTRY)[REGISTRY]
    predictions, accuracy = predict_models(
        registry, hold_out=F.col("id") % hold_out_every == 0
    )
    log.info("accuracy on the held-out rows: %s", accuracy)
    return predictions
