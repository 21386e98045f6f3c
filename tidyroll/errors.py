"""Exceptions that callers are expected to handle."""


class InputError(ValueError):
    """Raised when an input is missing or cannot be loaded as the expected dataset."""


class RunFailed(RuntimeError):
    """Raised when a run fails. The message states the cause, as recorded in the run log."""
