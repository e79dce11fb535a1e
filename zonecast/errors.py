"""User-facing exceptions with actionable error messages."""


class MissingInputError(RuntimeError):
    """Raised when a table, column, month or saved model required by a job is missing."""
