"""Errors caused by invalid data, as opposed to the cluster or the code."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import PySparkException


class BadDataError(Exception):
    """Raised when a strict job encounters invalid data. Its tables are left unchanged."""


@contextmanager
def reporting_bad_data() -> Iterator[None]:
    """Convert a ``raise_error`` inside a Spark job into a ``BadDataError``."""
    try:
        yield
    except PySparkException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise BadDataError(error.getMessageParameters()["errorMessage"]) from error
