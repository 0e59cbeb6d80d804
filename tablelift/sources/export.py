"""Read and write database exports: one `<table>.parquet` file or directory per table.

An optional `views.json` in the same directory maps database view names to their SQL queries.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablelift.database import Database
from tablelift.files import Folder
from tablelift.schema import resolve_read_schema
from tablelift.workspace import run_concurrently, write_table

_SUFFIX = ".parquet"
_VIEWS_FILE = "views.json"


@dataclass(frozen=True)
class StoredTable:
    """A table's Parquet paths and its schema, which is resolved only when the table is needed."""

    parts: tuple[str, ...]
    schema: StructType | None = None

    def checked(self, spark: SparkSession, name: str) -> StoredTable:
        """Return a copy with its schema validated and resolved. Reads only a Parquet footer."""
        return StoredTable(
            self.parts,
            resolve_read_schema(name, spark.read.parquet(*self.parts).schema),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as a DataFrame."""
        return spark.read.schema(self.schema).parquet(*self.parts)


def list_exported_tables(
    folder: Folder, include: Iterable[str] | None = None
) -> dict[str, StoredTable]:
    """Return the tables in an export, optionally limited to the names in `include`."""
    if include is None:
        names = [
            name.removesuffix(_SUFFIX)
            for name in folder.entries()
            if name.endswith(_SUFFIX)
        ]
    else:
        names = [name for name in include if folder.exists(name + _SUFFIX)]
    return {name: StoredTable((folder.path(name + _SUFFIX),)) for name in names}


def read_exported_views(folder: Folder) -> dict[str, str]:
    """Return the database view definitions declared in an export."""
    return (
        json.loads(folder.read_text(_VIEWS_FILE)) if folder.exists(_VIEWS_FILE) else {}
    )


def write_export(database: Database, path: str) -> Database:
    """Write a self-contained export and return a database backed by the written files.

    Never overwrites: raises an error if a table already exists at `path`.
    """

    def export_table(name: str) -> DataFrame:
        return write_table(database[name], f"{path}/{name}{_SUFFIX}")

    exported_dfs = run_concurrently(database.spark, export_table, database.tables)
    if database.views:
        Folder(database.spark, path).create_text(
            _VIEWS_FILE, json.dumps(dict(database.views))
        )
    return database.with_tables(dict(zip(database.tables, exported_dfs)))
