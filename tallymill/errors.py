"""Errors that callers are expected to handle."""


class ValidationError(ValueError):
    """Raised when the data fails a validation check that must abort the job."""
