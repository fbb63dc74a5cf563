"""Exceptions raised by tripgrid."""


class VerificationError(RuntimeError):
    """Raised when written rows do not match the expected data. The write is not published."""
