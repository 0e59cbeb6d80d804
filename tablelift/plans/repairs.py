"""Optional steps that maintain referential integrity across renames and deletes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelift.database import Database
from tablelift.functions.literals import is_true, apply_renames
from tablelift.operators.hierarchy import find_nearest_marked_ancestors
from tablelift.operators.joins import join_on_keys
from tablelift.operators.mutations import union_all, update
from tablelift.ownership import (
    UNINSTALLED,
    get_registry_entries,
    build_marked_view_tree,
    get_module_states,
    replace_registry_entries,
)
from tablelift.plans.step import Step, step
from tablelift.schema import (
    DEFAULTS,
    FIELD_MODEL,
    FIELDS,
    MODULES,
    REGISTRY,
    USERS,
    VIEW_MODEL,
    VIEWS,
    table_of,
)
from tablelift.workspace import materialize

# Columns that hold a model name, by table.
MODEL_COLUMNS = {REGISTRY: ("model",), VIEWS: ("model",), FIELDS: ("model", "relation")}


def rename_models(
    renames: Mapping[str, str], tables: Sequence[str] = (*MODEL_COLUMNS,)
) -> Step:
    """Build a step that renames models across `tables`. Each value is renamed at most once."""

    def apply(database: Database) -> Database:
        for table in tables:
            assignments = {
                name: apply_renames(F.col(name), renames)
                for name in MODEL_COLUMNS[table]
            }
            database = database.with_tables(
                {table: update(database[table], assignments)}
            )
        return database

    parameters = {"renames": renames, "tables": set(tables)}
    return Step("rename_models", apply, changes=tables, parameters=parameters)


@step(changes=[FIELDS, DEFAULTS, REGISTRY])
def merge_duplicate_fields(database: Database) -> Database:
    """Deduplicate fields, keeping the lowest id, and remap defaults and registry entries to it."""
    fields, key = database[FIELDS], ["model", "name"]
    canonical_fields = (
        fields.groupBy(*key).agg(
            F.min("id").alias("kept_id"), F.count("*").alias("definitions")
        )
    ).filter("definitions > 1")
    duplicates = join_on_keys(fields.select("id", *key), canonical_fields, key).filter(
        "id <> kept_id"
    )
    id_mapping = materialize(duplicates.select("id", "kept_id"))

    remapped_entries = _remap_foreign_key(
        get_registry_entries(database, FIELD_MODEL), "res_id", id_mapping
    )
    return database.with_tables(
        {
            FIELDS: join_on_keys(
                fields, id_mapping, ["id"], "left_anti", hot_keys=False
            ),
            DEFAULTS: _remap_foreign_key(database[DEFAULTS], "field_id", id_mapping),
            REGISTRY: replace_registry_entries(
                database, [FIELD_MODEL], remapped_entries
            ),
        }
    )


def purge_orphan_entries(models: Sequence[str]) -> Step:
    """Build a step that deletes registry entries for `models` whose record does not exist."""

    def apply(database: Database) -> Database:
        records = union_all(
            database[table_of(model)].select(F.lit(model).alias("model"), "id")
            for model in models
        ).withColumnRenamed("id", "res_id")
        valid_entries = join_on_keys(
            get_registry_entries(database, *models),
            records,
            ["model", "res_id"],
            "left_semi",
        )
        return database.with_tables(
            {REGISTRY: replace_registry_entries(database, models, valid_entries)}
        )

    return Step(
        "purge_orphan_entries",
        apply,
        changes=[REGISTRY],
        reads=[table_of(model) for model in models],
        parameters={"models": set(models)},
    )


@step(changes=[DEFAULTS], reads=[FIELDS, USERS])
def purge_dangling_defaults(database: Database) -> Database:
    """Delete the defaults whose field or user does not exist, emulating ON DELETE CASCADE."""
    fields = database[FIELDS].selectExpr("id AS field_id")
    users = database[USERS].selectExpr("id AS user_id")
    global_defaults = database[DEFAULTS].filter("user_id IS NULL")
    user_defaults = join_on_keys(database[DEFAULTS], users, ["user_id"], "left_semi")
    valid_defaults = join_on_keys(
        global_defaults.union(user_defaults), fields, ["field_id"], "left_semi"
    )
    return database.with_tables({DEFAULTS: valid_defaults})


@step(changes=[VIEWS, REGISTRY], reads=[MODULES])
def purge_uninstalled_views(database: Database) -> Database:
    """Delete views owned only by uninstalled modules, their descendants and registry entries."""
    entries = get_registry_entries(database, VIEW_MODEL)
    uninstalled_views = (
        join_on_keys(
            entries.select("module", "res_id"),
            get_module_states(database),
            ["module"],
            "left",
        )
        .groupBy(F.col("res_id").alias("id"))
        .agg(F.bool_and(is_true(F.col("state") == UNINSTALLED)).alias("abandoned"))
        .filter("abandoned")
    )
    ancestors = find_nearest_marked_ancestors(
        build_marked_view_tree(database, uninstalled_views)
    )
    ids_to_delete = materialize(ancestors.filter("outcome = 'marked'").select("id"))
    retained_entries = join_on_keys(
        entries, ids_to_delete.toDF("res_id"), ["res_id"], "left_anti"
    )
    return database.with_tables(
        {
            VIEWS: join_on_keys(
                database[VIEWS], ids_to_delete, ["id"], "left_anti", hot_keys=False
            ),
            REGISTRY: replace_registry_entries(
                database, [VIEW_MODEL], retained_entries
            ),
        }
    )


def _remap_foreign_key(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    joined = join_on_keys(df, id_mapping.toDF(column, "_kept_id"), [column], "left")
    return update(joined, {column: F.coalesce("_kept_id", column)}).drop("_kept_id")
