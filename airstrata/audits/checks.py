"""Shared helpers for building the daily quality reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions import clock


def sum_by_day(counts: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Sum the given columns per ``reading_day``."""
    by_day = counts.groupBy(clock.day().alias("reading_day"))
    return by_day.agg(*(F.sum(name).alias(name) for name in columns))


def unpivot_checks(daily_counts: DataFrame, total_column: str) -> DataFrame:
    """Unpivot the check columns into ``check_name`` and ``failing``, keeping ``total_column``."""
    unpivoted = daily_counts.unpivot(
        ["reading_day", total_column], None, "check_name", "failing"
    )
    return unpivoted.select("reading_day", "check_name", total_column, "failing")
