"""Jobs that ingest tables from other formats into an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelift.database import Database
from tablelift.jobs.running import resolve_output_folder
from tablelift.schema import SCHEMAS, VIEWS
from tablelift.sources.export import write_export
from tablelift.sources.text import read_text


def load_text_export(
    spark: SparkSession, source: str, output: str | None = None, table: str = VIEWS
) -> DataFrame:
    """Load text files from `source` as a typed table; malformed rows go to `<table>_quarantine`."""
    valid_df, quarantine_df = read_text(spark, source, SCHEMAS[table])
    tables = Database({table: valid_df, f"{table}_quarantine": quarantine_df})
    return write_export(tables, resolve_output_folder(spark, output))[table]
