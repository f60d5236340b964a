"""Exact percentiles of integer values.

Rows are pre-aggregated into a histogram, so the data shuffled for each group depends on
the range of values rather than the row count. Values must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's row count (``counted``) and percentiles at rank ceil(p * n / 100)."""

    def value_at(percentile: int) -> Column:
        return _min_value_where(
            value_column, 100 * F.col("up_to") >= percentile * F.col("counted")
        )

    groups = _build_cumulative_histogram(df, keys, value_column).groupBy(
        "key_hash", *keys, "counted"
    )
    percentiles_df = groups.agg(
        *(value_at(percentile).alias(name) for name, percentile in percentiles.items())
    )
    return percentiles_df.drop("key_hash")


def values_with_median(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return each group's distinct values with its row count (``counted``) and ``median``."""
    group_window = Window.partitionBy("key_hash", *keys)
    twice_cumulative_count = 2 * F.col("up_to")
    lower = _min_value_where(
        value_column, twice_cumulative_count >= F.col("counted")
    ).over(group_window)
    upper = _min_value_where(
        value_column, twice_cumulative_count > F.col("counted")
    ).over(group_window)
    return _build_cumulative_histogram(df, keys, value_column).select(
        *keys, value_column, "counted", (lower / 2 + upper / 2).alias("median")
    )


def _build_cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return the cumulative count (``up_to``) and group total (``counted``) per group and value."""
    histogram = df.groupBy(*keys, value_column).agg(F.count("*").alias("copies"))
    # As in ``sorted_aggregate``, a leading hash makes the sort cheap.
    group_window = Window.partitionBy("key_hash", *keys)
    return histogram.withColumn("key_hash", F.xxhash64(*keys)).select(
        "*",
        F.sum("copies").over(group_window.orderBy(value_column)).alias("up_to"),
        F.sum("copies").over(group_window).alias("counted"),
    )


def _min_value_where(value_column: str, condition: Column) -> Column:
    return F.min(F.when(condition, F.col(value_column)))
