"""Step that enables customer statements by configuring two group links and four defaults."""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelift.database import Database
from tablelift.errors import DataError
from tablelift.functions.literals import create_literal_df, map_value
from tablelift.operators.joins import join_on_keys, semi_join, anti_join
from tablelift.operators.mutations import insert
from tablelift.operators.references import LINK_KEY, filter_resolvable_entries
from tablelift.operators.screening import format_invalid_rows
from tablelift.operators.upserts import update_else_insert
from tablelift.ownership import get_registry_entries
from tablelift.plans.step import step
from tablelift.schema import DEFAULTS, FIELDS, GROUP_LINKS, GROUP_MODEL, REGISTRY
from tablelift.workspace import run_concurrently, materialize


class GroupRef(NamedTuple):
    """The symbolic name of an access group."""

    module: str
    name: str


# Members of the invoicing group get access to both statement types.
INVOICING_GROUP = GroupRef("account", "group_account_invoice")
STATEMENT_GROUPS = (
    GroupRef("partner_statement", "group_activity_statement"),
    GroupRef("partner_statement", "group_outstanding_statement"),
)
GROUPS = (INVOICING_GROUP, *STATEMENT_GROUPS)

# The wizards that print statements, and the default values to set for their fields.
WIZARD_MODELS = (
    "statement.common.wizard",
    "activity.statement.wizard",
    "outstanding.statement.wizard",
)
SETTINGS = {
    "aging_type": "days",
    "show_aging_buckets": True,
    "filter_partners_non_due": False,
    "filter_negative_balances": False,
}


@step(changes=[GROUP_LINKS, DEFAULTS], reads=[REGISTRY, FIELDS])
def configure_statements(database: Database) -> Database:
    """Link the invoicing group to the statement groups and set the wizards' defaults.

    If any wizard has a default, existing defaults are updated and none are inserted; otherwise one
    is inserted per settings field. Raises `DataError` before making any changes if a group cannot
    be resolved or a default exists for a wizard field that is not in `SETTINGS`.
    """
    fields = get_wizard_fields(database)
    lookups = [
        lambda: get_group_ids(database),
        lambda: _format_unknown_fields(database[DEFAULTS], fields),
    ]
    group_ids, unknown_fields = run_concurrently(
        database.spark, lambda lookup: lookup(), lookups
    )
    _check_preconditions(
        unresolved=[tuple(group) for group in GROUPS if group not in group_ids],
        unknown_fields=unknown_fields,
    )

    settings = fields.selectExpr("field_id", "setting AS json_value").dropna()
    defaults = update_else_insert(
        database[DEFAULTS], settings, ["field_id"], id_column="id", assume_unique=True
    )
    links = _add_group_links(database[GROUP_LINKS], group_ids)
    return database.with_tables({GROUP_LINKS: links, DEFAULTS: defaults})


def get_group_entries(database: Database) -> DataFrame:
    """Return `module`, `name` and the lowest and highest id of each resolvable group in `GROUPS`."""
    group_filter = F.lit(False)
    for group in GROUPS:
        group_filter |= (F.col("module") == group.module) & (
            F.col("name") == group.name
        )
    return (
        filter_resolvable_entries(get_registry_entries(database, GROUP_MODEL))
        .filter(group_filter)
        .groupBy("module", "name")
        .agg(F.min("res_id").alias("lowest_id"), F.max("res_id").alias("highest_id"))
    )


def get_group_ids(database: Database) -> dict[GroupRef, int]:
    """Map each resolvable group in `GROUPS` to its lowest id."""
    return {
        GroupRef(row.module, row.name): row.lowest_id
        for row in get_group_entries(database).collect()
    }


def get_wizard_fields(database: Database) -> DataFrame:
    """Return each wizard field's `field_id`, `model`, `name` and JSON-encoded `setting`, if any.

    The result is materialized because Spark cannot estimate how selective the filter is, and would
    otherwise shuffle the entire defaults table for the join.
    """
    json_settings = {name: json.dumps(value) for name, value in SETTINGS.items()}
    setting = map_value(F.col("name"), json_settings).alias("setting")
    fields = database[FIELDS].filter(F.col("model").isin(*WIZARD_MODELS))
    return materialize(
        fields.select(F.col("id").alias("field_id"), "model", "name", setting)
    )


def get_wizard_defaults(database: Database) -> DataFrame:
    """Return the `id` and `json_value` of each wizard default, joined to `get_wizard_fields`."""
    defaults = database[DEFAULTS].select("id", "field_id", "json_value")
    return join_on_keys(defaults, get_wizard_fields(database), ["field_id"])


def _format_unknown_fields(defaults: DataFrame, fields: DataFrame) -> str:
    """Format the wizard fields that have a default but are not in `SETTINGS`."""
    unknown_fields = semi_join(
        fields.filter("setting IS NULL"), defaults, ["field_id"], hot_keys=False
    )
    return format_invalid_rows(unknown_fields.select("model", "name").distinct())


def _check_preconditions(unresolved: list[tuple], unknown_fields: str) -> None:
    errors = []
    if unresolved:
        errors.append(f"unresolved groups: {', '.join(map(repr, unresolved))}")
    if unknown_fields:
        errors.append(f"defaults on unknown wizard fields: {unknown_fields}")
    if errors:
        raise DataError("; ".join(errors))


def _add_group_links(links: DataFrame, group_ids: dict[GroupRef, int]) -> DataFrame:
    invoicing_id = group_ids[INVOICING_GROUP]
    implied_ids = sorted({group_ids[group] for group in STATEMENT_GROUPS})
    pairs = [{"gid": invoicing_id, "hid": group_id} for group_id in implied_ids]
    required_links = create_literal_df(
        links.sparkSession, pairs, "gid bigint, hid bigint"
    )
    # Push the filter down to the scan to avoid shuffling the whole link table for two rows.
    existing_links = links.filter(
        (F.col("gid") == invoicing_id) & F.col("hid").isin(implied_ids)
    )
    return insert(
        links, anti_join(required_links, existing_links, LINK_KEY, hot_keys=False)
    )
