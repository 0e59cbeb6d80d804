"""Set-based, restartable database migrations on Apache Spark."""

from tablelift.database import Database
from tablelift.errors import (
    CommitError,
    DataError,
    MigrationError,
    SchemaError,
    StepFailed,
)
from tablelift.plans.runner import migrate
from tablelift.plans.step import Step, sql_step, step
from tablelift.session import build_session
from tablelift.sources.snapshots import load_tables

__all__ = [
    "CommitError",
    "DataError",
    "Database",
    "MigrationError",
    "SchemaError",
    "Step",
    "StepFailed",
    "build_session",
    "load_tables",
    "migrate",
    "sql_step",
    "step",
]
