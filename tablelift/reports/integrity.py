"""Unique and foreign key checks for file-based tables, which do not enforce constraints."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelift.database import Database
from tablelift.operators.joins import anti_join
from tablelift.operators.mutations import union_all
from tablelift.schema import (
    DEFAULTS,
    FIELDS,
    GROUP_LINKS,
    GROUP_MODEL,
    MODULES,
    REGISTRY,
    USERS,
    VIEWS,
)


class NaturalKey(NamedTuple):
    """A two-column unique key, plus the `payload` columns compared to detect conflicts."""

    table: str
    columns: tuple[str, str]
    payload: tuple[str, ...] = ()


class ForeignKey(NamedTuple):
    """A foreign key constraint, optionally restricted to target rows of `target_model`."""

    table: str
    column: str
    target_table: str
    target_column: str = "id"
    target_model: str | None = None


NATURAL_KEYS = (
    NaturalKey(REGISTRY, ("module", "name"), ("model", "res_id")),
    NaturalKey(FIELDS, ("model", "name"), ("ttype", "relation")),
    NaturalKey(DEFAULTS, ("field_id", "user_id"), ("json_value",)),
    NaturalKey(GROUP_LINKS, ("gid", "hid")),
)

FOREIGN_KEYS = (
    ForeignKey(REGISTRY, "module", MODULES, "name"),
    ForeignKey(VIEWS, "inherit_id", VIEWS),
    ForeignKey(DEFAULTS, "field_id", FIELDS),
    ForeignKey(DEFAULTS, "user_id", USERS),
    ForeignKey(GROUP_LINKS, "gid", REGISTRY, "res_id", GROUP_MODEL),
    ForeignKey(GROUP_LINKS, "hid", REGISTRY, "res_id", GROUP_MODEL),
)


def find_duplicate_keys(
    database: Database, keys: Sequence[NaturalKey] = NATURAL_KEYS
) -> DataFrame:
    """Return each duplicated key value, flagged as `conflicting` if its rows' payloads differ."""

    def check_key(key: NaturalKey) -> DataFrame:
        payload = F.struct(*key.payload)
        is_conflicting = (
            F.min(payload) != F.max(payload) if key.payload else F.lit(False)
        )
        first, second = (F.col(name).cast("string") for name in key.columns)
        key_cols = first.alias("key_1"), second.alias("key_2")
        return (
            database[key.table]
            .groupBy(*key.columns)
            .agg(F.count("*").alias("row_count"), is_conflicting.alias("conflicting"))
            .filter("row_count > 1")
            .select(
                F.lit(key.table).alias("table_name"),
                *key_cols,
                "row_count",
                "conflicting",
            )
        )

    return union_all(map(check_key, keys))


def find_dangling_references(
    database: Database, keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return each unmatched foreign key value with its row count. Nulls are ignored."""

    def check_key(key: ForeignKey) -> DataFrame:
        targets = database[key.target_table]
        if key.target_model:
            targets = targets.filter(F.col("model") == key.target_model)
        targets = targets.select(F.col(key.target_column).alias("value"))
        refs = database[key.table].select(F.col(key.column).alias("value")).dropna()
        return anti_join(
            refs.groupBy("value").count(), targets, ["value"], hot_keys=False
        ).select(
            F.lit(key.table).alias("table_name"),
            F.lit(key.column).alias("column_name"),
            F.col("value").cast("string").alias("missing_value"),
            F.col("count").alias("row_count"),
        )

    return union_all(map(check_key, keys))
