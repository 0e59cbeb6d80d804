"""Migration steps: functions that transform one database state into the next."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence, Set
from dataclasses import dataclass, field
from typing import Any

from tablelift.database import Database, get_referenced_tables
from tablelift.errors import SchemaError


@dataclass(frozen=True)
class Step:
    """A named transformation that is committed atomically across all the tables it modifies.

    `changes` and `reads` list tables that must exist. `creates` and `drops` list tables the step
    adds or removes, which need not exist. A run loads and validates only these before writing.

    `parameters` holds the plain values that `apply` depends on. A run can be resumed only if the
    step names and parameters match those of the steps it has already committed.
    """

    name: str
    apply: Callable[[Database], Database]
    changes: Sequence[str] = ()
    reads: Sequence[str] = ()
    creates: Sequence[str] = ()
    drops: Sequence[str] = ()
    parameters: Mapping[str, Any] = field(default_factory=dict)

    def __call__(self, database: Database) -> Database:
        after = self.apply(database)
        undeclared = set(after.replaced_since(database)).difference(
            self.changes, self.creates
        )
        undeclared |= set(after.dropped_since(database)).difference(self.drops)
        if undeclared:
            tables = ", ".join(sorted(undeclared))
            raise SchemaError(
                f"a step must declare the tables it changes or drops: {tables}"
            )
        return after

    @property
    def fingerprint(self) -> str:
        """SHA-256 hash of the parameters, independent of ordering within mappings and sets."""
        return hashlib.sha256(_canonical(self.parameters).encode()).hexdigest()


def step(**tables: Sequence[str]) -> Callable[[Callable[[Database], Database]], Step]:
    """Decorate a function as a `Step` of the same name. Accepts the four `Step` table lists."""
    return lambda func: Step(func.__name__, func, **tables)


def sql_step(
    name: str, queries: Mapping[str, str], parameters: Mapping[str, Any] | None = None
) -> Step:
    """Create a step that overwrites tables with SQL query results; see `Database.sql`.

    Every query runs against the state before the step and must match its target table's schema.
    """

    def apply(database: Database) -> Database:
        results = {
            table: database.sql(query, parameters) for table, query in queries.items()
        }
        for table, df in results.items():
            if df.dtypes != database[table].dtypes:
                raise SchemaError(
                    f"the query for {table} gives other columns: {df.dtypes}"
                )
        return database.with_tables(results)

    reads = _flatten_unique(
        sorted(get_referenced_tables(query)) for query in queries.values()
    )
    step_parameters = {"queries": queries, "parameters": parameters or {}}
    return Step(
        name, apply, changes=list(queries), reads=reads, parameters=step_parameters
    )


def combine_steps(name: str, *steps: Step) -> Step:
    """Combine steps into a single step that applies them in order and commits atomically."""

    def apply(database: Database) -> Database:
        for substep in steps:
            database = substep(database)
        return database

    return Step(
        name,
        apply,
        changes=_flatten_unique(substep.changes for substep in steps),
        reads=_flatten_unique(substep.reads for substep in steps),
        creates=_flatten_unique(substep.creates for substep in steps),
        drops=_flatten_unique(substep.drops for substep in steps),
        parameters={"steps": [(substep.name, substep.parameters) for substep in steps]},
    )


def get_required_tables(steps: Iterable[Step]) -> list[str]:
    """Return the tables the steps read or modify, excluding those created by an earlier step."""
    required, created = [], set()
    for s in steps:
        required.append(
            [name for name in (*s.changes, *s.reads) if name not in created]
        )
        created.update(s.creates)
    return _flatten_unique(required)


def get_optional_tables(steps: Iterable[Step]) -> list[str]:
    """Return the tables the steps create or drop, which need not exist beforehand."""
    return _flatten_unique([*s.creates, *s.drops] for s in steps)


def _canonical(value: Any) -> str:
    if isinstance(value, (Mapping, Set)):
        items = value.items() if isinstance(value, Mapping) else value
        return "{" + ", ".join(sorted(map(_canonical, items))) + "}"
    if isinstance(value, (list, tuple)):
        return "[" + ", ".join(map(_canonical, value)) + "]"
    return repr(value)


def _flatten_unique(name_lists: Iterable[Sequence[str]]) -> list[str]:
    return list(dict.fromkeys(name for names in name_lists for name in names))
