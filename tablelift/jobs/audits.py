"""Read-only jobs that audit a database before migration."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelift.operators.checksums import checksums
from tablelift.operators.mutations import union_all
from tablelift.operators.profile import (
    compute_balanced_ranges,
    profile_columns,
    estimate_distinct_counts,
)
from tablelift.reports import integrity, readiness
from tablelift.schema import (
    DEFAULTS,
    FIELDS,
    GROUP_LINKS,
    LEAVE_TYPES,
    MODULES,
    REGISTRY,
    REQUIRED_COLUMNS,
    USERS,
    VIEWS,
)
from tablelift.sources.snapshots import load_tables

log = logging.getLogger(__name__)


def snapshot_scan(spark: SparkSession, source: str) -> DataFrame:
    """Validate an export against the declared schemas and profile every required column."""
    database = load_tables(spark, source, *REQUIRED_COLUMNS)
    return union_all(
        _with_table_name(table, profile_columns(database[table], columns))
        for table, columns in REQUIRED_COLUMNS.items()
    )


def pending_work_probe(spark: SparkSession, source: str) -> DataFrame:
    """Return a boolean for each condition that selects a migration branch or signals pending work."""
    tables = (MODULES, REGISTRY, FIELDS, DEFAULTS, USERS, LEAVE_TYPES)
    return readiness.check_pending_work(load_tables(spark, source, *tables))


def migration_preflight(spark: SparkSession, source: str) -> DataFrame:
    """Report blocking issues and rows the migration would skip, and log whether it can start."""
    database = load_tables(spark, source, REGISTRY, MODULES, FIELDS, DEFAULTS, USERS)
    findings_df = readiness.run_preflight_checks(database)
    if readiness.passes_preflight(findings_df):
        log.info("the migration may start")
    else:
        log.error("the migration must not start: see the blocking findings")
    return findings_df


def duplicate_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find natural key values that occur in more than one row."""
    tables = [key.table for key in integrity.NATURAL_KEYS]
    return integrity.find_duplicate_keys(load_tables(spark, source, *tables))


def dangling_reference_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find foreign key values with no matching row in the referenced table."""
    tables = (REGISTRY, MODULES, VIEWS, DEFAULTS, FIELDS, USERS, GROUP_LINKS)
    return integrity.find_dangling_references(load_tables(spark, source, *tables))


def approx_read_ranges(
    spark: SparkSession, source: str, table: str = REGISTRY, parts: int = 16
) -> DataFrame:
    """Compute id ranges with roughly equal row counts for transferring a table in parallel."""
    return compute_balanced_ranges(
        load_tables(spark, source, table)[table], "id", parts
    )


def approx_column_profile(
    spark: SparkSession,
    source: str,
    tables: Sequence[str] = (REGISTRY, VIEWS, FIELDS, DEFAULTS),
) -> DataFrame:
    """Compute null and approximate distinct counts per column to identify candidate keys."""
    database = load_tables(spark, source, *tables)
    return union_all(
        _with_table_name(table, estimate_distinct_counts(database[table]))
        for table in tables
    )


def table_checksums(
    spark: SparkSession, source: str, tables: Sequence[str] = tuple(REQUIRED_COLUMNS)
) -> DataFrame:
    """Compute checksums for comparing two copies of a database without colocating the data."""
    database = load_tables(spark, source, *tables)
    return union_all(
        _with_table_name(table, checksums(database[table])) for table in tables
    )


def _with_table_name(table: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), "*")
