"""Immutable database state: named tables and the views defined over them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from string import Formatter
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablelift.errors import SchemaError


@dataclass(frozen=True, eq=False)
class Database:
    """An immutable collection of named DataFrames. Every change returns a new state.

    A view is a Spark SQL query that references tables and views with brace placeholders, such as
    `SELECT id FROM {res_users} WHERE active`. It is always resolved against the state it is read
    from. Escape literal braces by doubling them.

    `unopened` lists tables that exist but were not requested and so have not been loaded.
    """

    tables: Mapping[str, DataFrame]
    views: Mapping[str, str] = field(default_factory=dict)
    unopened: frozenset[str] = frozenset()

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        for df in self.tables.values():
            return df.sparkSession
        return SparkSession.active()

    def __contains__(self, name: str) -> bool:
        return name in self.tables or name in self.views

    def __getitem__(self, name: str) -> DataFrame:
        self.require([name])
        if name in self.tables:
            return self.tables[name]
        return self.sql(self.views[name])

    def sql(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a query with `{name}` placeholders for tables and views and `:name` bind parameters."""
        sources = {name: self[name] for name in get_referenced_tables(query)}
        return self.spark.sql(query, dict(parameters or {}), **sources)

    def require(self, names: Iterable[str]) -> None:
        """Raise `SchemaError` unless all the named tables and views exist."""
        missing = sorted({name for name in names if name not in self})
        self._require_opened(missing)
        if missing:
            raise SchemaError(f"no such table or view: {', '.join(missing)}")

    def with_tables(self, tables: Mapping[str, DataFrame]) -> Database:
        """Add or replace tables."""
        self._require_opened(tables)
        conflicts = sorted(tables.keys() & self.views.keys())
        if conflicts:
            raise SchemaError(
                f"a database view cannot be written to: {', '.join(conflicts)}"
            )
        return replace(self, tables={**self.tables, **tables})

    def with_views(self, views: Mapping[str, str]) -> Database:
        """Add new views. Each may reference views defined before it."""
        state = self
        for name, query in views.items():
            if name in state:
                raise SchemaError(f"{name} exists already")
            state.require(get_referenced_tables(query))
            state = replace(state, views={**state.views, name: query})
        return state

    def drop(self, names: Iterable[str]) -> Database:
        """Drop tables or views, cascading to all views that transitively depend on them.

        Names that do not exist are ignored. No files are modified.
        """
        dropped = set(names)
        self._require_opened(dropped)
        dropped |= {
            view
            for view in self.views
            if dropped.intersection(resolve_view_dependencies([view], self.views))
        }
        return replace(
            self,
            tables={
                name: df for name, df in self.tables.items() if name not in dropped
            },
            views={
                name: query for name, query in self.views.items() if name not in dropped
            },
        )

    def replaced_since(self, previous: Database) -> list[str]:
        """Return the names of tables added or replaced since a previous state."""
        return [
            name
            for name, df in self.tables.items()
            if previous.tables.get(name) is not df
        ]

    def dropped_since(self, previous: Database) -> list[str]:
        """Return the names of tables dropped since a previous state."""
        return [name for name in previous.tables if name not in self.tables]

    def _require_opened(self, names: Iterable[str]) -> None:
        undeclared = sorted(self.unopened.intersection(names))
        if undeclared:
            raise SchemaError(
                f"a step must declare the tables it uses: {', '.join(undeclared)}"
            )


def resolve_view_dependencies(
    names: Iterable[str], views: Mapping[str, str]
) -> list[str]:
    """Return the given names plus the transitive dependencies of any views among them."""
    resolved = list(dict.fromkeys(names))
    for name in resolved:
        resolved += sorted(
            get_referenced_tables(views.get(name, "")).difference(resolved)
        )
    return resolved


def get_referenced_tables(query: str) -> set[str]:
    """Return the names of the tables and views referenced by a query."""
    return {name for _, name, _, _ in Formatter().parse(query) if name}
