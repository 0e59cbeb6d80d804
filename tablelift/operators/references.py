"""Resolve symbolic references, `(module, model, name)`, to record ids using the registry.

The registry may contain duplicate names. It is deduplicated to one row per name before every join
to avoid fan-out, keeping the lowest `res_id` so that results are deterministic. A reference with a
null key column never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelift.operators.joins import join_on_keys, semi_join
from tablelift.operators.mutations import insert
from tablelift.operators.screening import ValidationResult, require_empty, validate_rows
from tablelift.operators.upserts import insert_if_absent
from tablelift.workspace import materialize

SYMBOLIC_NAME_KEY = ["module", "model", "name"]
LINK_KEY = ["gid", "hid"]


def filter_resolvable_entries(registry: DataFrame) -> DataFrame:
    """Return the registry rows with a non-null `model` and `res_id`."""
    return registry.filter("model IS NOT NULL AND res_id IS NOT NULL")


def first_match(registry: DataFrame) -> DataFrame:
    """Return each name's lowest `res_id`, the lowest registry id with that value, and its row count."""
    return (
        filter_resolvable_entries(registry)
        .groupBy(*SYMBOLIC_NAME_KEY)
        .agg(
            F.min(F.struct("res_id", "id")).alias("first"),
            F.count("*").alias("matches"),
        )
        .select(
            *SYMBOLIC_NAME_KEY,
            "first.res_id",
            F.col("first.id").alias("registry_id"),
            "matches",
        )
    )


def get_record_ids(registry: DataFrame, model: str) -> DataFrame:
    """Return the lowest `res_id` for each `module` and `name` of the given model."""
    model_entries = filter_resolvable_entries(registry).filter(F.col("model") == model)
    return model_entries.groupBy("module", "name").agg(F.min("res_id").alias("res_id"))


def resolve_refs(
    refs: DataFrame, registry: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Add each reference's `res_id` and `candidates`, the number of distinct ids it matches.

    An unresolved reference gets zero candidates and a null id, or raises `DataError` when `strict`.
    """
    entries = filter_resolvable_entries(registry).select(*SYMBOLIC_NAME_KEY, "res_id")
    # Filter to the referenced names first to reduce the data in subsequent shuffles.
    lookup_df = (
        semi_join(entries, refs, SYMBOLIC_NAME_KEY)
        .groupBy(*SYMBOLIC_NAME_KEY)
        .agg(
            F.min("res_id").alias("res_id"),
            F.count_distinct("res_id").alias("candidates"),
        )
    )
    resolved = join_on_keys(refs, lookup_df, SYMBOLIC_NAME_KEY, "left").fillna(
        {"candidates": 0}
    )
    if strict:
        resolved = materialize(resolved)
        unresolved = (
            resolved.filter("res_id IS NULL").select(*SYMBOLIC_NAME_KEY).distinct()
        )
        require_empty(unresolved, "unresolved references")
    return resolved


def resolve_link_endpoints(requests: DataFrame, record_ids: DataFrame) -> DataFrame:
    """Add `gid` for `(module, name)` and `hid` for `(ref_module, ref_name)`, null if unresolved.

    `record_ids` is the result of `get_record_ids`.
    """
    record_ids = record_ids.select("module", "name", "res_id")
    for *key_cols, id_col in (
        ("module", "name", "gid"),
        ("ref_module", "ref_name", "hid"),
    ):
        requests = join_on_keys(
            requests, record_ids.toDF(*key_cols, id_col), key_cols, "left"
        )
    return requests


def validate_links(resolved: DataFrame, *, strict: bool = False) -> ValidationResult:
    """Reject link requests with an unresolved endpoint, or raise `DataError` when `strict`.

    The rejection reason is `missing_source`, `missing_target` or `missing_both`.
    """
    missing_source = F.col("gid").isNull()
    missing_target = F.col("hid").isNull()
    result = validate_rows(
        resolved,
        F.when(missing_source & missing_target, "missing_both")
        .when(missing_source, "missing_source")
        .when(missing_target, "missing_target"),
    )
    if strict:
        unresolved = result.rejected.select(
            "module", "name", "ref_module", "ref_name", "reason"
        )
        require_empty(unresolved.distinct(), "unresolved links")
    return result


def add_links(
    links: DataFrame, new_links: DataFrame, *, skip_existing: bool = True
) -> DataFrame:
    """Deduplicate and insert links that do not exist yet, or append all if `skip_existing` is false."""
    if skip_existing:
        return insert_if_absent(
            links, new_links.dropDuplicates(LINK_KEY), LINK_KEY, assume_unique=True
        )
    return insert(links, new_links)
