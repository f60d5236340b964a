"""Impute PM2.5 from a station's other measurements."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.columns import GASES, STATION_COLUMNS, TIME_COLUMN
from airstrata.functions import clock
from airstrata.models import regression
from airstrata.operators.joins import broadcast_if_small, null_safe_join

# Shrinkage: a station's bias correction gets half weight at this many training rows.
_ROWS_FOR_HALF_WEIGHT = 10


def estimate_pm25(hours: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate PM2.5 for rows with PM10 from ``cutoff`` onward, training on earlier rows.

    A network-wide model predicts the log ratio of PM2.5 to PM10 from the gases and the time
    of day. A per-station bias correction is then added.
    """
    features = _build_features()
    features_df = hours.filter("pm10_avg > 0").withColumns(features)
    is_before_cutoff = F.col(TIME_COLUMN) < clock.timestamp_literal(cutoff)

    train_df = features_df.filter(is_before_cutoff).filter("pm25_avg > 0")
    log_ratio = F.log(F.col("pm25_avg") / F.col("pm10_avg"))
    predicted = regression.fit(train_df, features, log_ratio).prediction()
    corrections_df = train_df.groupBy(*STATION_COLUMNS).agg(
        (F.sum(log_ratio - predicted) / (F.count("*") + _ROWS_FOR_HALF_WEIGHT)).alias(
            "correction"
        )
    )

    predictions_df = features_df.filter(~is_before_cutoff).withColumn(
        "ratio", predicted
    )
    return null_safe_join(
        predictions_df, broadcast_if_small(corrections_df), STATION_COLUMNS, "left"
    ).selectExpr(
        TIME_COLUMN,
        *STATION_COLUMNS,
        "pm10_avg",
        "pm25_avg",
        "pm25_avg <= 0 AS is_missing",
        "pm10_avg * exp(ratio + coalesce(correction, 0)) AS estimated_pm25",
    )


def _build_features() -> dict[str, Column]:
    pm10 = F.col("pm10_avg")
    features = {
        "pm10_level": F.log(pm10),
        **regression.time_of_day_features(F.hour(TIME_COLUMN)),
    }
    for gas in GASES:
        level = F.col(gas.average)
        features[f"has_{gas.prefix}"] = (level > 0).cast("double")
        features[f"{gas.prefix}_ratio"] = F.when(
            level > 0, F.log(level / pm10)
        ).otherwise(0.0)
    return features
