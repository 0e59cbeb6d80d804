"""Shared job helpers for applying steps to an input, with or without committing them."""

from __future__ import annotations

import logging
import warnings
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablelift.database import Database
from tablelift.errors import DataError, RunIncomplete, StepFailed
from tablelift.plans.runner import (
    SnapshotTarget,
    CommitTarget,
    open_for_steps,
    run_steps,
)
from tablelift.plans.step import Step
from tablelift.workspace import new_folder_path, write_table

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]


def example_defaults(*parameters: str) -> Callable[[Job], Job]:
    """Mark parameters whose defaults are only examples, so the CLI requires explicit values."""

    def decorator(job: Job) -> Job:
        job.example_defaults = parameters
        return job

    return decorator


def preview_step(spark: SparkSession, source: str, step: Step) -> Database:
    """Apply a step and return the resulting database without committing it."""
    return step(open_for_steps(spark, source, [step]).database)


def commit(
    spark: SparkSession,
    source: str,
    steps: Sequence[Step],
    output: str | None,
    *,
    count_changes: bool = False,
) -> SnapshotTarget:
    """Commit steps until one rejects the data. The result exposes `origin` and the last `state`."""
    origin = open_for_steps(spark, source, steps)
    target = SnapshotTarget(
        origin, resolve_output_folder(spark, output), count_changes=count_changes
    )
    run_until_rejected(target, steps)
    return target


def run_until_rejected(target: CommitTarget, steps: Sequence[Step]) -> None:
    """Run steps, stopping with a warning on a `DataError`. Other failures are re-raised."""
    try:
        run_steps(target, steps)
    except StepFailed as exc:
        if not isinstance(exc.cause, DataError):
            raise
        warnings.warn(RunIncomplete(str(exc)), stacklevel=2)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output`, or a new path under the shared checkpoint folder if it is None."""
    if output is None:
        output = new_folder_path(spark, "output")
        log.info("writing to %s", output)
    return output


def write_rejected_rows(rejected_df: DataFrame, output: str | None, table: str) -> None:
    """Write rejected rows to `<table>.parquet` in the job's output folder."""
    write_table(
        rejected_df,
        f"{resolve_output_folder(rejected_df.sparkSession, output)}/{table}.parquet",
    )
