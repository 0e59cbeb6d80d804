"""Run journal: one entry per step and table, stored with the output.

A step's entries are written as part of its commit, so they are always consistent with the tables.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelift.database import Database
from tablelift.errors import CommitError
from tablelift.operators.diff import summarize_table_changes
from tablelift.plans.step import Step
from tablelift.sources.snapshots import Snapshot, SnapshotStore

JournalEntry = dict[str, Any]

_NO_CHANGES = {"inserted": 0, "updated": 0, "deleted": 0}
_RECORD_SCHEMA = """
    notes struct<journal: array<struct<
        step_no int, step_name string, table_name string, status string,
        inserted bigint, updated bigint, deleted bigint, error string
    >>>
"""


def build_committed_entries(
    number: int, step: Step, before: Database, after: Database, *, counted: bool
) -> list[JournalEntry]:
    """Build a successful step's entries. Row counts of changed tables are null unless `counted`."""
    changed_tables = [*after.replaced_since(before), *after.dropped_since(before)]
    counts = {name: _NO_CHANGES for name in _get_declared_tables(step, before)}
    counts.update({name: {} for name in changed_tables})
    if counted and changed_tables:
        for row in summarize_table_changes(before, after, changed_tables).collect():
            counts[row.table_name] = {
                change_type: row[change_type] for change_type in _NO_CHANGES
            }
    counts = counts or {None: _NO_CHANGES}
    return [
        _build_entry(number, step, name, "committed", **counts[name]) for name in counts
    ]


def record_failure(
    store: SnapshotStore,
    latest: Snapshot,
    remaining_steps: Sequence[Step],
    error: Exception,
) -> None:
    """Record the first of `remaining_steps` as failed and the rest as skipped."""
    entries = []
    for offset, step in enumerate(remaining_steps):
        status, error_message = ("skipped", None) if offset else ("failed", str(error))
        for name in _get_declared_tables(step, latest.database) or [None]:
            number = latest.number + 1 + offset
            entries.append(
                _build_entry(
                    number, step, name, status, error=error_message, **_NO_CHANGES
                )
            )
    attempts_dir = _attempts_folder(latest.number + 1)
    record = json.dumps({"notes": {"journal": entries}})
    store.folder.create_text(
        f"{attempts_dir}/{len(store.folder.entries(attempts_dir)):06d}.json", record
    )


def read_journal(spark: SparkSession, output: str) -> DataFrame:
    """Read the journal of the run in `output`. A failure is listed until a retry commits the step."""
    store = SnapshotStore(spark, output)
    paths = store.commit_files()
    if not paths:
        raise CommitError(f"{store.folder.uri} holds no run")
    attempts_dir = _attempts_folder(len(paths))
    for last_attempt in store.folder.entries(attempts_dir)[-1:]:
        paths.append(store.folder.path(f"{attempts_dir}/{last_attempt}"))
    return spark.read.json(paths, _RECORD_SCHEMA).select(F.inline("notes.journal"))


def _get_declared_tables(step: Step, database: Database) -> list[str]:
    return [name for name in (*step.changes, *step.drops) if name in database]


def _build_entry(
    number: int, step: Step, table: str | None, status: str, **details: Any
) -> JournalEntry:
    entry = {
        "step_no": number,
        "step_name": step.name,
        "table_name": table,
        "status": status,
    }
    return {**entry, **details}


def _attempts_folder(step_number: int) -> str:
    return f"failures/{step_number:06d}"
