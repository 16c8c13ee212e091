"""Custom exceptions raised by jobs."""


class InvalidSourceError(ValueError):
    """Raised when the input is invalid and must not be loaded."""


class ReconciliationError(RuntimeError):
    """Raised when the stored rows do not reconcile with the loaded rows."""


class JobError(RuntimeError):
    """Raised when a job fails to produce all of its outputs."""
