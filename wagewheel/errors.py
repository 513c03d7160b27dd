"""Exceptions that a scheduler or caller may want to handle separately."""


class InvalidRowsError(ValueError):
    """Raised in strict mode when a task finds rows that it would otherwise quarantine."""


class CommitConflictError(RuntimeError):
    """A concurrent writer committed to the same tables first. The task is safe to retry."""
