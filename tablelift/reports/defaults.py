"""Data quality checks for stored default values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelift.database import Database
from tablelift.functions.json_text import json_scalar_kind
from tablelift.functions.literals import map_value
from tablelift.operators.joins import join_on_keys
from tablelift.plans.statements import get_wizard_defaults
from tablelift.schema import DEFAULTS, FIELDS

# Expected JSON scalar type of a default value, keyed by field type.
JSON_TYPE_BY_FIELD_TYPE = {
    "boolean": "boolean",
    "char": "string",
    "text": "string",
    "selection": "string",
    "date": "string",
    "integer": "number",
    "float": "number",
    "many2one": "number",
}
INVALID_VERDICTS = ("no_field", "bad")


def validate_defaults(database: Database) -> DataFrame:
    """Return each default with its field's `ttype` and a validation `verdict`.

    The verdict is `no_field`, `no_value`, `unchecked` (no rule for the field type), `ok` (strict
    JSON that is null or of the expected type), or otherwise `bad`.
    """
    defaults = database[DEFAULTS].select("id", "field_id", "json_value")
    fields = database[FIELDS].selectExpr("id AS field_id", "ttype", "true AS has_field")
    expected_type = map_value(F.col("ttype"), JSON_TYPE_BY_FIELD_TYPE)
    verdict = (
        F.when(F.col("has_field").isNull(), "no_field")
        .when(F.col("json_value").isNull(), "no_value")
        .when(expected_type.isNull(), "unchecked")
        .when(json_scalar_kind(F.col("json_value")).isin(expected_type, "null"), "ok")
        .otherwise("bad")
    )
    joined = join_on_keys(defaults, fields, ["field_id"], "left")
    return joined.withColumn("verdict", verdict).drop("has_field")


def find_wrong_key_updates(database: Database) -> DataFrame:
    """Find defaults that end up incorrect if statement settings are updated on the wrong key.

    Legacy hand-written scripts looked up the wizard defaults, then matched their ids against
    `field_id` instead of `id` in the update. That skips the intended rows and can overwrite
    unrelated ones. `intended_value` is the correct result; `legacy_value` is the scripts' result.
    """
    defaults = database[DEFAULTS].select("id", "field_id", "json_value")
    # Emit two updates per wizard default: the intended one keyed on its field_id, and the
    # erroneous one that uses its id as the field_id.
    updates = get_wizard_defaults(database).selectExpr(
        "stack(2, field_id, setting, NULL, id, NULL, setting) AS (field_id, intended, legacy)"
    )
    updates_by_field = updates.groupBy("field_id").agg(
        F.max("intended").alias("intended_value"), F.max("legacy").alias("legacy_value")
    )
    result_cols = {
        name: F.coalesce(name, "json_value")
        for name in ("intended_value", "legacy_value")
    }
    return (
        join_on_keys(defaults, updates_by_field, ["field_id"])
        .withColumns(result_cols)
        .filter("intended_value IS DISTINCT FROM legacy_value")
    )
