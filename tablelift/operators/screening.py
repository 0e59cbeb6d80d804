"""Dealing with rows that break a rule: set them aside, or refuse to go on."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelift.errors import DataError
from tablelift.functions.literals import is_true, map_value
from tablelift.workspace import new_folder_path, write_table

_MAX_ERROR_EXAMPLES = 10


class ValidationResult(NamedTuple):
    """Rows that may go on, and the others with a `reason` column. Together they are the input."""

    accepted: DataFrame
    rejected: DataFrame


def validate_rows(rows: DataFrame, reason: Column) -> ValidationResult:
    """Reject the rows for which `reason` is not null."""
    return ValidationResult(
        accepted=rows.filter(reason.isNull()),
        rejected=rows.filter(reason.isNotNull()).withColumn("reason", reason),
    )


def require_empty(offenders: DataFrame, problem: str) -> None:
    """Raise `DataError`, naming the offending rows as `name_all` does, if there are any.

    This runs a job at once. An error expression inside a plan would be no safeguard, because the
    optimizer removes it when its column is not used.
    """
    if named := format_invalid_rows(offenders):
        raise DataError(f"{problem}: {named}")


def format_invalid_rows(offenders: DataFrame) -> str:
    """List values or keys for an error message; empty if there are none.

    The message stays short: beyond the first few, it gives the path of a table that holds them all.
    """
    examples = offenders.take(_MAX_ERROR_EXAMPLES + 1)
    named = (
        repr(row[0] if len(row) == 1 else tuple(row))
        for row in examples[:_MAX_ERROR_EXAMPLES]
    )
    listing = ", ".join(sorted(named))
    if len(examples) <= _MAX_ERROR_EXAMPLES:
        return listing
    folder = new_folder_path(offenders.sparkSession, "offenders")
    return f"{listing} and more; all {write_table(offenders, folder).count()} are in {folder}"


def require_unique(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise `DataError` if two rows share a key."""
    repeated = (
        rows.groupBy(*key)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .drop("_rows")
    )
    require_empty(repeated, f"more than one row for ({', '.join(key)})")


def map_values(
    rows: DataFrame,
    column: str,
    mapping: Mapping[Any, Any],
    into: str,
    *,
    strict: bool = True,
) -> DataFrame:
    """Translate `column` into a new column through a fixed mapping, and add the flag `known`.

    A value that the mapping lacks, null included, raises `DataError` when `strict`. Otherwise it
    translates to null with `known` false.
    """
    known = is_true(F.col(column).isin(list(mapping)))
    if strict:
        require_empty(
            rows.filter(~known).select(column).distinct(), f"unknown values of {column}"
        )
    return rows.withColumns({into: map_value(F.col(column), mapping), "known": known})
