"""Statistics per city and pollutant."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.columns import CITY_COLUMNS, POLLUTANTS
from airstrata.functions import clock
from airstrata.functions.base import stack_rows, sum_of
from airstrata.layers.views import filter_valid_records
from airstrata.operators.grouping import sorted_aggregate

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def zero_fill_bias(station_hours: DataFrame) -> DataFrame:
    """Compute each city's monthly means with and without zero-filled missing values."""
    monthly = station_hours.groupBy(
        *CITY_COLUMNS, clock.month_start().alias("month_start")
    ).agg(
        F.count("*").alias("station_rows"),
        *(F.sum(p.average).alias(f"{p.prefix}_total") for p in POLLUTANTS),
        *(
            F.count_if(F.col(p.average) == 0).alias(f"{p.prefix}_zeros")
            for p in POLLUTANTS
        ),
    )
    pollutant_rows = (
        (F.lit(p.label), f"{p.prefix}_total", f"{p.prefix}_zeros") for p in POLLUTANTS
    )
    return monthly.select(
        "*", stack_rows(pollutant_rows, "pollutant", "total", "zero_rows")
    ).selectExpr(
        *CITY_COLUMNS,
        "month_start",
        "pollutant",
        "station_rows",
        "zero_rows",
        "total / station_rows AS mean_with_zeros",
        "try_divide(total, station_rows - zero_rows) AS mean_without_zeros",
    )


def correlations(station_hours: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per city and pollutant pair, where both are positive.

    The result is null if either is constant over those rows. To avoid exploding each row into
    21 pairs, rows are pre-aggregated by their set of measured pollutants, and each pair then
    sums the partial aggregates of the sets that contain both pollutants.
    """
    pairs = (
        (F.lit(a.label), F.lit(b.label), a.prefix, b.prefix, f"{a.prefix}_{b.prefix}")
        for a, b in combinations(POLLUTANTS, 2)
    )
    pair_stats = _sum_by_measured_set(station_hours).select(
        *CITY_COLUMNS,
        "n",
        stack_rows(pairs, "pollutant_a", "pollutant_b", "x", "y", "products"),
    )
    has_both = F.least("x.low", "y.low") > 0

    def masked_col(name: str) -> Column:
        return F.when(has_both, F.col(name))

    def has_variance(side: str) -> Column:
        return F.min(masked_col(f"{side}.low")) < F.max(masked_col(f"{side}.high"))

    n, x, y = (F.sum(masked_col(name)) for name in ("n", "x.total", "y.total"))
    xx, yy, xy = (
        F.sum(masked_col(name)) for name in ("x.squares", "y.squares", "products")
    )
    pearson = F.try_divide(n * xy - x * y, F.sqrt((n * xx - x * x) * (n * yy - y * y)))
    return pair_stats.groupBy(*CITY_COLUMNS, "pollutant_a", "pollutant_b").agg(
        F.coalesce(n, F.lit(0)).alias("pairs"),
        F.when(has_variance("x") & has_variance("y"), pearson).alias("correlation"),
    )


def _sum_by_measured_set(station_hours: DataFrame) -> DataFrame:
    values = {p.prefix: F.col(p.average).cast("double") for p in POLLUTANTS}
    measured_bitmask = sum_of(
        F.when(value > 0, 1 << bit).otherwise(0)
        for bit, value in enumerate(values.values())
    )

    def summarise(value: Column) -> Column:
        return F.struct(
            F.sum(value).alias("total"),
            F.sum(value * value).alias("squares"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )

    return station_hours.groupBy(*CITY_COLUMNS, measured_bitmask.alias("measured")).agg(
        F.count("*").alias("n"),
        *(summarise(value).alias(name) for name, value in values.items()),
        *(
            F.sum(values[a] * values[b]).alias(f"{a}_{b}")
            for a, b in combinations(values, 2)
        ),
    )


def estimate_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate all-time percentiles per city and pollutant using a bounded-size sketch."""
    group_keys = (*CITY_COLUMNS, "pollutant_id")
    valid_readings = filter_valid_records(readings).withColumn(
        "value", F.col("pollutant_avg").cast("double")
    )
    percentiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates = sorted_aggregate(
        valid_readings,
        group_keys,
        F.count("*").alias("readings"),
        percentiles.alias("at"),
    )
    return estimates.select(
        *group_keys,
        "readings",
        *(F.get("at", i).alias(name) for i, name in enumerate(_QUANTILES)),
    )
