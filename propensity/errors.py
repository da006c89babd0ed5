"""Custom exceptions raised by this library."""


class PropensityError(Exception):
    """Base exception that lets a scheduler distinguish bad input from an unexpected failure."""


class InvalidInputError(PropensityError, ValueError):
    """Raised when an input table or setting is invalid."""


class NotFoundError(PropensityError, LookupError):
    """Raised when a source, table or saved model does not exist."""


class TooLargeError(PropensityError):
    """Raised when data that must fit in one process, such as a vocabulary, exceeds its size limit."""
