"""Custom exceptions raised by jobs."""


class InputError(ValueError):
    """Raised when the input cannot be processed. The message describes the problem."""


class InsufficientDataError(InputError):
    """Raised when the input is valid but insufficient for one analysis. The study skips that analysis and continues."""
