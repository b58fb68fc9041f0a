"""Custom exceptions raised by the library."""


class TallyfallError(Exception):
    """Base class for all Tallyfall exceptions."""


class ConfigurationError(TallyfallError):
    """A setting or data source is invalid for the requested operation."""


class SchemaError(TallyfallError):
    """An input is missing a table or column, or has a column of the wrong type."""


class MissingTableError(SchemaError, KeyError):
    """The requested table does not exist in the store."""


class ReconciliationError(TallyfallError):
    """The output failed reconciliation against the input and was not published."""


class ConflictError(TallyfallError):
    """Another writer has modified the same store."""


class ConvergenceError(TallyfallError):
    """An iterative fit did not converge within its tolerance."""


def require_same_count(label: str, expected: int, actual: int) -> None:
    """Raise ``ReconciliationError`` if the actual row count differs from the expected count."""
    if expected != actual:
        raise ReconciliationError(f"{label}: expected {expected} rows, found {actual}")
