"""Jobs for access groups and their implied-group links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelift.jobs.running import write_rejected_rows
from tablelift.operators.references import LINK_KEY, add_links, validate_links
from tablelift.plans.links import UNRESOLVED_REQUESTS, resolve_link_requests
from tablelift.reports import groups
from tablelift.schema import GROUP_LINKS, REGISTRY, STAGED_RECORDS
from tablelift.sources.snapshots import load_tables
from tablelift.workspace import materialize


def link_refs(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Return the group links, with each missing requested link inserted once and flagged `added`.

    Requests with an unresolved endpoint are written out as rejected rows, or raise if `strict`.
    """
    database = load_tables(spark, source, GROUP_LINKS, STAGED_RECORDS, REGISTRY)
    accepted, rejected = validate_links(
        materialize(resolve_link_requests(database)), strict=strict
    )
    write_rejected_rows(rejected, output, UNRESOLVED_REQUESTS)
    return add_links(
        _with_added_flag(database[GROUP_LINKS], False), _with_added_flag(accepted, True)
    )


def append_links(spark: SparkSession, source: str) -> DataFrame:
    """Return the group links plus one `added` row per resolved request, without deduplicating."""
    database = load_tables(spark, source, GROUP_LINKS, STAGED_RECORDS, REGISTRY)
    new_links = _with_added_flag(
        validate_links(resolve_link_requests(database)).accepted, True
    )
    return add_links(
        _with_added_flag(database[GROUP_LINKS], False), new_links, skip_existing=False
    )


def implied_group_closure(spark: SparkSession, source: str) -> DataFrame:
    """Return the transitive closure of the implied-group links."""
    return groups.find_implied_groups(load_tables(spark, source, GROUP_LINKS))


def implied_group_cycles(spark: SparkSession, source: str) -> DataFrame:
    """Return the groups that are part of a cycle, which unvalidated inserts can create."""
    return groups.find_group_cycles(load_tables(spark, source, GROUP_LINKS))


def statement_access_gain(spark: SparkSession, source: str) -> DataFrame:
    """Return the direct and transitive access each group gains from the two statement links."""
    return groups.find_access_gained_by_statements(
        load_tables(spark, source, GROUP_LINKS, REGISTRY)
    )


def _with_added_flag(links: DataFrame, added: bool) -> DataFrame:
    return links.select(*LINK_KEY, F.lit(added).alias("added"))
