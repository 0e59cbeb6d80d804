"""Run steps in order, committing each one, stopping at the first failure and resuming on rerun."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import SparkSession

from tablelift.database import Database
from tablelift.errors import CommitError, StepFailed
from tablelift.plans import journal
from tablelift.plans.step import Step, get_optional_tables, get_required_tables
from tablelift.sources.snapshots import Snapshot, SnapshotStore, open_input

log = logging.getLogger(__name__)


class CommitTarget(Protocol):
    """Destination that steps are committed to."""

    @property
    def state(self) -> Database:
        """The last committed state."""

    def committed_steps(self) -> list[tuple[str, str]]:
        """Return the name and fingerprint of each step committed by this or an earlier run."""

    def commit(self, step: Step, new_state: Database) -> None:
        """Commit a step's changes atomically."""

    def record_failure(self, remaining_steps: Sequence[Step], error: Exception) -> None:
        """Record the first of `remaining_steps` as failed and the rest as skipped."""


def run_steps(target: CommitTarget, steps: Sequence[Step]) -> Database:
    """Apply the steps that `target` has not committed yet, and return the final state.

    The first failure raises `StepFailed`; rerunning the same steps resumes from the failed one.
    Raises `CommitError` if the committed steps or their parameters do not match `steps`.
    """
    committed = target.committed_steps()
    names = [name for name, _ in committed]
    if names != [step.name for step in steps[: len(committed)]]:
        raise CommitError(
            f"other steps have been committed here already: {', '.join(names)}"
        )
    for step, (_, fingerprint) in zip(steps, committed):
        if step.fingerprint != fingerprint:
            raise CommitError(
                f"step {step.name!r} has been committed here with other parameters"
            )
    for index, step in enumerate(steps[len(committed) :], len(committed)):
        log.info("step %d of %d: %s", index + 1, len(steps), step.name)
        try:
            target.commit(step, step(target.state))
        except Exception as error:
            target.record_failure(steps[index:], error)
            raise StepFailed(step.name, error) from error
    return target.state


class SnapshotTarget:
    """Commits each step as a snapshot in an output folder, along with its journal entries.

    With `count_changes`, the entries include the number of rows inserted, updated and deleted,
    at the cost of one diff per changed table.
    """

    def __init__(self, origin: Snapshot, output: str, *, count_changes: bool = False):
        self.origin = origin.database
        self.store = SnapshotStore(origin.database.spark, output)
        self._latest = self.store.start(origin)
        self._count_changes = count_changes

    @property
    def state(self) -> Database:
        return self._latest.database

    def committed_steps(self) -> list[tuple[str, str]]:
        commits = self.store.history()[1:] if self._latest.number else []
        return [(label, metadata.get("fingerprint")) for label, metadata in commits]

    def commit(self, step: Step, new_state: Database) -> None:
        staged = self.store.stage(self._latest, new_state, step.name)
        entries = journal.build_committed_entries(
            staged.number,
            step,
            self.state,
            staged.database,
            counted=self._count_changes,
        )
        self._latest = self.store.commit(
            staged, journal=entries, fingerprint=step.fingerprint
        )

    def record_failure(self, remaining_steps: Sequence[Step], error: Exception) -> None:
        journal.record_failure(self.store, self._latest, remaining_steps, error)


def open_for_steps(spark: SparkSession, source: str, steps: Sequence[Step]) -> Snapshot:
    """Open and validate only the input tables that the steps declare."""
    return open_input(
        spark, source, get_required_tables(steps), get_optional_tables(steps)
    )


def migrate(
    spark: SparkSession,
    source: str,
    output: str,
    steps: Sequence[Step],
    *,
    count_changes: bool = False,
) -> Database:
    """Migrate the export at `source` into `output`, or resume an incomplete run in `output`.

    The input is never modified. Unchanged tables are carried forward without being copied. The
    result contains the tables that the steps declare; call `load_tables` on the output to get all.
    """
    origin = open_for_steps(spark, source, steps)
    return run_steps(SnapshotTarget(origin, output, count_changes=count_changes), steps)
