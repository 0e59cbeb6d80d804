"""Jobs that process stored default values and their fields.

Jobs that insert defaults return the full table with an `old_id` column, which is null for new rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelift.functions.json_text import to_json_scalar
from tablelift.jobs.running import commit, write_rejected_rows
from tablelift.operators import upserts
from tablelift.operators.screening import map_values
from tablelift.plans import defaults
from tablelift.plans.defaults import DEFAULT_KEY, SET
from tablelift.plans.statements import get_wizard_defaults
from tablelift.reports.defaults import (
    INVALID_VERDICTS,
    validate_defaults,
    find_wrong_key_updates,
)
from tablelift.reports.overview import with_old_id
from tablelift.schema import DEFAULT_CHANGES, DEFAULTS, FIELDS, USERS
from tablelift.sources.snapshots import load_tables
from tablelift.workspace import materialize

# Maps each field type to the column type used to store its values.
STORAGE_TYPES = {
    "char": "varchar",
    "selection": "varchar",
    "text": "text",
    "boolean": "bool",
    "integer": "int8",
    "many2one": "int8",
    "float": "float8",
    "date": "date",
}


def merge_default_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge changes made since the export into the defaults table in a single commit."""
    run = commit(spark, source, [defaults.merge_default_changes], output)
    return with_old_id(run.state[DEFAULTS], run.origin[DEFAULTS])


def upsert_by_row(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest `set` value for each key and commit the result."""
    run = commit(spark, source, [defaults.upsert_defaults()], output)
    return with_old_id(run.state[DEFAULTS], run.origin[DEFAULTS])


def upsert_by_batch(spark: SparkSession, source: str) -> DataFrame:
    """Upsert like `upsert_by_row`, but skip inserts for fields that already have a default."""
    database = load_tables(spark, source, DEFAULTS, DEFAULT_CHANGES)
    upserted_database = defaults.upsert_defaults(batch_by=["field_id"])(database)
    return with_old_id(upserted_database[DEFAULTS], database[DEFAULTS])


def seed_edited_defaults(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Insert defaults from `set` changes for missing keys, leaving existing rows unchanged.

    Candidates with a null `field_id` or conflicting values are written to `rejected_candidates`.
    """
    database = load_tables(spark, source, DEFAULTS, DEFAULT_CHANGES)
    changes_df = database[DEFAULT_CHANGES].filter(F.col("change_kind") == SET)
    accepted_df, rejected_df = upserts.validate_candidates(
        changes_df.select(*DEFAULT_KEY, "json_value"),
        DEFAULT_KEY,
        required=["field_id"],
    )
    write_rejected_rows(rejected_df, output, "rejected_candidates")
    seeded_df = upserts.insert_if_absent(
        database[DEFAULTS], accepted_df, DEFAULT_KEY, id_column="id", assume_unique=True
    )
    return with_old_id(seeded_df, database[DEFAULTS])


def fill_boolean_defaults(spark: SparkSession, source: str) -> DataFrame:
    """Insert a default of false for every boolean field that has no default."""
    database = load_tables(spark, source, DEFAULTS, FIELDS)
    return with_old_id(
        defaults.fill_boolean_defaults(database)[DEFAULTS], database[DEFAULTS]
    )


def validate_default_values(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate each default against its field type and copy invalid rows to `quarantine`."""
    validated_df = materialize(
        validate_defaults(load_tables(spark, source, DEFAULTS, FIELDS))
    )
    write_rejected_rows(
        validated_df.filter(F.col("verdict").isin(*INVALID_VERDICTS)),
        output,
        "quarantine",
    )
    return validated_df


def statement_defaults(spark: SparkSession, source: str) -> DataFrame:
    """Return each statement wizard default with the setting that will replace it."""
    return get_wizard_defaults(load_tables(spark, source, DEFAULTS, FIELDS))


def legacy_default_update_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find defaults that an update keyed on `id` instead of `field_id` would miss or overwrite."""
    return find_wrong_key_updates(load_tables(spark, source, DEFAULTS, FIELDS))


def encode_user_settings(spark: SparkSession, source: str) -> DataFrame:
    """Encode each user's signature and active flag in the JSON format used by stored defaults."""
    return load_tables(spark, source, USERS)[USERS].select(
        "id",
        to_json_scalar(F.col("signature")).alias("signature_json"),
        to_json_scalar(F.col("active")).alias("active_json"),
    )


def field_storage_types(
    spark: SparkSession,
    source: str,
    mapping: Mapping[str, str] = STORAGE_TYPES,
    strict: bool = False,
) -> DataFrame:
    """Map each field to its storage type. If `strict`, an unmapped field type raises an error."""
    fields_df = load_tables(spark, source, FIELDS)[FIELDS].select("id", "ttype")
    return map_values(fields_df, "ttype", mapping, "storage_type", strict=strict)
