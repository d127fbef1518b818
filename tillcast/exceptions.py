"""Input errors that fail a job. Each message states what needs to be fixed."""


class InputError(ValueError):
    """Raised when the input is invalid and cannot be processed."""


class MissingColumnError(InputError):
    """Raised when a required column is missing."""


class NothingToFillError(InputError):
    """Raised when a column to impute has no values from which to compute a mean or mode."""


class MalformedDateError(InputError):
    """Raised when a strict load encounters a value that is not a valid yyyy-MM-dd date."""
