"""Exceptions raised by jobs."""


class DataCheckError(RuntimeError):
    """Raised when a failed data quality check aborts a job."""


class RunStopped(RuntimeError):
    """Raised when a job is asked to stop before all its outputs are complete."""
