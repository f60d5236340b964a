"""Time periods used to partition and refresh tables."""

from collections.abc import Collection
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.columns import TIME_COLUMN

# Periods are integer partition values such as 20240102. Their cardinality is bounded by the
# calendar, so they are safe to collect to the driver.
Periods = Collection[int]


class Grain(Enum):
    """Time granularity of a partition. Each value is the name of the partition column."""

    HOUR = "by_hour"
    DAY = "by_day"
    MONTH = "by_month"
    ALL = "by_all"

    def period(self, time_column: str = TIME_COLUMN) -> Column:
        """Return the partition value for a timestamp: yyyyMMddHH, yyyyMMdd, yyyyMM or 0."""
        month_expr = f"year(date({time_column})) * 100L + month(date({time_column}))"
        day_expr = f"({month_expr}) * 100 + day(date({time_column}))"
        hour_expr = f"({day_expr}) * 100 + hour({time_column})"
        return F.expr(
            {
                Grain.HOUR: hour_expr,
                Grain.DAY: day_expr,
                Grain.MONTH: month_expr,
                Grain.ALL: "0L",
            }[self]
        )

    def periods_of(self, df: DataFrame, time_column: str = TIME_COLUMN) -> set[int]:
        return {
            period
            for (period,) in df.select(self.period(time_column)).distinct().collect()
        }

    def whole_days(self, periods: Periods) -> tuple[set[int], set[int]]:
        """Return the enclosing day-or-coarser periods, and all periods at this grain they cover."""
        if self is not Grain.HOUR:
            return set(periods), set(periods)
        days = {period // 100 for period in periods}
        return days, {day * 100 + hour for day in days for hour in range(24)}


DEFAULT_GRAIN = Grain.DAY


@dataclass(frozen=True)
class KeyBuckets:
    """Alternative to ``Grain`` for tables that are hash-partitioned by key instead of by time."""

    keys: tuple[str, ...]
    count: int
    value: str = "by_bucket"

    def period(self, time_column: str = TIME_COLUMN) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.count))

    def periods_of(self, df: DataFrame) -> set[int]:
        return {bucket for (bucket,) in df.select(self.period()).distinct().collect()}
