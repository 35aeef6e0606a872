"""Exceptions for actionable, user-facing job failures."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Exceptions Spark raises when a query or the underlying storage fails.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


class SalesweaveError(Exception):
    """Base class for all salesweave exceptions."""


class MissingInputError(SalesweaveError, FileNotFoundError):
    """A required input table or directory does not exist."""


class NotPublishedError(MissingInputError):
    """A report requires a table that has not been published to the warehouse."""


class NoWarehouseError(NotPublishedError):
    """A report was requested before anything was published to the warehouse."""


class FeedError(SalesweaveError, ValueError):
    """A feed definition is incomplete or does not match the feed's data."""


class MalformedFileError(FeedError):
    """An export contains a malformed file."""

    def __init__(self, file_name: str, reason: str) -> None:
        super().__init__(f"{file_name} cannot be loaded: {reason}")
        self.file_name = file_name


class ParameterError(SalesweaveError, ValueError):
    """A job received an invalid parameter."""


class IntegrityError(SalesweaveError):
    """Output tables are inconsistent with each other."""


def summarize_error(error: Exception) -> str:
    """Return the first line of the error message, omitting any query plan or stack trace."""
    cause = (
        error.java_exception.getMessage() if isinstance(error, Py4JJavaError) else error
    )
    return str(cause).strip().partition("\n")[0]


def require_positive(name: str, value: int) -> None:
    """Raise ``ParameterError`` if ``value`` is zero or negative."""
    if value <= 0:
        raise ParameterError(f"{name} must be a positive number, not {value}")
