"""Versioned database snapshots: the commit log of a file-based migration.

    <output>/tables/<table>/<number>-<attempt>/    immutable Parquet data
    <output>/commits/<number>.json                 manifest of the folders in each table

A snapshot becomes visible when its commit file is created, which happens after all its tables are
written. Multi-table changes are therefore atomic, and files left by a failed attempt are never
read. Unchanged tables are referenced rather than copied; this includes the input tables, which
must therefore stay in place. An output supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablelift.database import Database, resolve_view_dependencies
from tablelift.errors import CommitError, SchemaError
from tablelift.files import Folder
from tablelift.sources.export import (
    StoredTable,
    list_exported_tables,
    read_exported_views,
)
from tablelift.workspace import run_concurrently


@dataclass(frozen=True)
class Snapshot:
    """A persisted version of the database, with its commit label and metadata (`notes`).

    `stored` lists every table. `database` omits input tables that have not been requested; those
    are carried forward between snapshots without being loaded.
    """

    number: int
    label: str
    database: Database
    stored: Mapping[str, StoredTable]
    notes: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Append:
    """Rows to append to a table without rewriting it.

    Small parts are compacted into larger ones as they accumulate, and `compact` can reduce their
    rows during compaction. A table of n rows has about log n parts, and each row is rewritten
    about log n times.
    """

    rows: DataFrame
    compact: Callable[[DataFrame], DataFrame] | None = None


class SnapshotStore:
    """Reads and commits the snapshots in one output folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def is_started(self) -> bool:
        """Return whether any snapshot has been committed."""
        return self.folder.exists(_commit_file(0))

    def commit_files(self) -> list[str]:
        """Return the paths of all commit files, oldest first."""
        count = len(self.folder.entries("commits"))
        return [self.folder.path(_commit_file(number)) for number in range(count)]

    def labels(self) -> list[str]:
        """Return the label of each snapshot, oldest first."""
        return [label for label, _ in self.history()]

    def history(self) -> list[tuple[str, dict[str, Any]]]:
        """Return the label and notes of each snapshot, oldest first."""
        commits = map(self._commit, range(len(self.commit_files())))
        return [(commit["label"], commit["notes"]) for commit in commits]

    def read(
        self, number: int | None = None, names: Iterable[str] | None = ()
    ) -> Snapshot:
        """Read a snapshot by number, defaulting to the latest.

        Loads the tables the run has already used plus `names`, or all tables if `names` is None.
        """
        if number is None:
            number = max(len(self.commit_files()) - 1, 0)
        commit = self._commit(number)
        stored = {
            name: StoredTable(
                tuple(map(self._absolute, table["parts"])),
                table["schema"] and StructType.fromJson(table["schema"]),
            )
            for name, table in commit["tables"].items()
        }
        database, stored = _open_tables(self.spark, stored, commit["views"], names)
        return Snapshot(number, commit["label"], database, stored, commit["notes"])

    def start(
        self,
        input_snapshot: Snapshot,
        new_tables: Mapping[str, StructType] | None = None,
    ) -> Snapshot:
        """Commit the input as snapshot 0 without copying it, or resume from the latest snapshot.

        `new_tables` are created empty so that they can be read before the first append.
        """
        if self.is_started():
            initial_label = self._commit(0)["label"]
            if initial_label != input_snapshot.label:
                raise CommitError(
                    f"{self.folder.uri} was made from another input, {initial_label}"
                )
            return self.read(names=input_snapshot.database.tables)
        for table in input_snapshot.stored.values():
            for part in table.parts:
                if self.folder.overlaps(part):
                    raise CommitError(
                        f"the output {self.folder.uri} overlaps the input {part}"
                    )
        empty = {
            name: StoredTable((), schema) for name, schema in (new_tables or {}).items()
        }
        database = input_snapshot.database.with_tables(_read_all(self.spark, empty))
        return self.commit(
            Snapshot(
                0, input_snapshot.label, database, {**input_snapshot.stored, **empty}
            )
        )

    def create(self, database: Database, label: str) -> Snapshot:
        """Write all tables as snapshot 0. Fails if the folder contains snapshots or an export."""
        if list_exported_tables(self.folder):
            raise CommitError(f"{self.folder.uri} holds an export already")
        return self.publish(Snapshot(-1, label, Database({}), {}), database, label)

    def publish(self, base: Snapshot, database: Database, label: str) -> Snapshot:
        """Write the tables changed since `base` and commit them as the next snapshot."""
        return self.commit(self.stage(base, database, label))

    def stage(
        self,
        base: Snapshot,
        database: Database,
        label: str,
        appends: Mapping[str, Append] | None = None,
    ) -> Snapshot:
        """Write the tables of the snapshot after `base`, invisible to readers until `commit`."""
        number = base.number + 1
        if self.folder.exists(_commit_file(number)):
            raise CommitError(f"snapshot {number} exists already in {self.folder.uri}")
        writes = {
            name: ((), database[name])
            for name in database.replaced_since(base.database)
        }
        for name, append in (appends or {}).items():
            writes[name] = self._plan_append(base.stored.get(name), append)

        def write_part(name: str) -> StoredTable:
            retained_parts, df = writes[name]
            part = self.folder.path(f"tables/{name}/{number:06d}-{uuid.uuid4().hex}")
            df.write.parquet(part, mode="errorifexists")
            return StoredTable((*retained_parts, part), df.schema)

        written = dict(zip(writes, run_concurrently(self.spark, write_part, writes)))
        dropped = database.dropped_since(base.database)
        retained = {
            name: table for name, table in base.stored.items() if name not in dropped
        }
        database = database.with_tables(_read_all(self.spark, written))
        return Snapshot(number, label, database, {**retained, **written})

    def commit(self, staged: Snapshot, **notes: Any) -> Snapshot:
        """Commit a staged snapshot with `notes` as metadata. Never overwrites a commit."""
        tables = {
            name: {
                "parts": [
                    part.removeprefix(self.folder.path("")) for part in table.parts
                ],
                "schema": table.schema and table.schema.jsonValue(),
            }
            for name, table in staged.stored.items()
        }
        views = dict(staged.database.views)
        commit = {
            "label": staged.label,
            "notes": notes,
            "views": views,
            "tables": tables,
        }
        self.folder.create_text(_commit_file(staged.number), json.dumps(commit))
        return replace(staged, notes=notes)

    def _plan_append(
        self, table: StoredTable | None, append: Append
    ) -> tuple[tuple[str, ...], DataFrame]:
        """Return the parts to retain and the rows to write, including any compacted parts.

        A part is retained only if it is larger than all later parts combined.
        """
        parts = table.parts if table else ()
        sizes = [Folder(self.spark, part).size() for part in parts]
        for index, size in enumerate(sizes[:-1]):
            if size <= sum(sizes[index + 1 :]):
                small_parts_df = replace(table, parts=parts[index:]).read(self.spark)
                merged_df = append.rows.unionByName(small_parts_df)
                return parts[:index], (
                    append.compact(merged_df) if append.compact else merged_df
                )
        return parts, append.rows

    def _commit(self, number: int) -> dict[str, Any]:
        if not self.folder.exists(_commit_file(number)):
            raise CommitError(f"{self.folder.uri} has no snapshot {number}")
        return json.loads(self.folder.read_text(_commit_file(number)))

    def _absolute(self, part: str) -> str:
        return self.folder.path(part) if part.startswith("tables/") else part


def open_input(
    spark: SparkSession,
    path: str,
    names: Sequence[str] | None = None,
    optional: Iterable[str] = (),
    *,
    carry_others: bool = True,
) -> Snapshot:
    """Open an export, or the latest snapshot of another run's output, as the input of a job.

    The tables in `names` (all by default) and any existing `optional` tables are validated against
    their declared schemas. A missing required table raises `SchemaError`. The result is labelled
    with its location so that a restart can detect a different input.
    """
    store = SnapshotStore(spark, path)
    requested = None if names is None else [*names, *optional]
    if store.is_started():
        snapshot = store.read(names=requested)
        snapshot = replace(
            snapshot, label=f"snapshot {snapshot.number} of {store.folder.uri}"
        )
    else:
        views = read_exported_views(store.folder)
        table_filter = (
            None
            if carry_others or requested is None
            else resolve_view_dependencies(requested, views)
        )
        opened = _open_tables(
            spark, list_exported_tables(store.folder, table_filter), views, requested
        )
        snapshot = Snapshot(0, store.folder.uri, *opened)
    missing = sorted({name for name in names or () if name not in snapshot.database})
    if missing:
        raise SchemaError(f"{store.folder.uri} has no table {', '.join(missing)}")
    return snapshot


def load_tables(spark: SparkSession, path: str, *names: str) -> Database:
    """Load and validate the named tables (all by default) from an export or a run's output."""
    return open_input(spark, path, names or None, carry_others=False).database


def _open_tables(
    spark: SparkSession,
    stored: Mapping[str, StoredTable],
    views: Mapping[str, str],
    names: Iterable[str] | None,
) -> tuple[Database, dict[str, StoredTable]]:
    requested = stored if names is None else resolve_view_dependencies(names, views)
    unvalidated = [
        name for name in requested if name in stored and stored[name].schema is None
    ]
    validated = run_concurrently(
        spark, lambda name: stored[name].checked(spark, name), unvalidated
    )
    stored = {**stored, **dict(zip(unvalidated, validated))}
    readable = {
        name: table for name, table in stored.items() if table.schema is not None
    }
    return (
        Database(
            _read_all(spark, readable), views, frozenset(stored.keys() - readable)
        ),
        stored,
    )


def _read_all(
    spark: SparkSession, stored: Mapping[str, StoredTable]
) -> dict[str, DataFrame]:
    return {name: table.read(spark) for name, table in stored.items()}


def _commit_file(number: int) -> str:
    return f"commits/{number:06d}.json"
