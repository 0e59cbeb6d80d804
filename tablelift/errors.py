"""Exceptions raised by the library."""


class MigrationError(Exception):
    """Base class for all library errors."""


class SchemaError(MigrationError):
    """A table or column is missing, unexpected or of the wrong type."""


class DataError(MigrationError):
    """The data violates a constraint that an operation depends on."""


class CommitError(MigrationError):
    """A result cannot be written to the requested destination."""


class StepFailed(MigrationError):
    """A step failed and aborted the run. It made no changes; earlier steps remain committed."""

    def __init__(self, step_name: str, cause: Exception):
        super().__init__(f"step {step_name!r} failed: {cause}")
        self.step_name = step_name
        self.cause = cause


class RunIncomplete(MigrationError, UserWarning):
    """Warning that a step rejected the data and the job returned the state before that step."""
