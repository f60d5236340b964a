"""Distinguish sensor faults from real pollution.

A sensor is one pollutant at one station. For each sensor the model learns a baseline, using
statistics that are robust to the faults themselves:

* its typical deviation from its own recent readings;
* its typical deviation from its peers, the other stations in its city;
* how often it repeats a value.

A jump is scored by the smaller of the first two deviations, because real pollution affects
the peers too; if one is unavailable, the other is used. A deviation from the peers that
persists for hours is an offset, however gradually it developed.
Scores are in standard deviations.

A station's seven sensors stay in wide format through two shuffles, one by city and hour and
one by station; they are unpivoted only for scoring.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.columns import CITY_COLUMNS, LABELS, POLLUTANTS, STATION_COLUMNS
from airstrata.functions import clock
from airstrata.functions.base import stack_rows
from airstrata.models import sensor_history
from airstrata.models.sensor_history import BASELINE_COLUMNS
from airstrata.operators.grouping import choose_num_partitions
from airstrata.operators.joins import (
    BROADCAST_BYTES,
    broadcast_if_small,
    null_safe_join,
)

cloudpickle.register_pickle_by_value(sensor_history)

DEFAULT_FAULT_THRESHOLD = 5.0
# Negative readings are physically impossible, regardless of the sensor's baseline.
NEGATIVE_VALUE_SCORE = 10.0

_SENSORS = tuple(pollutant.prefix for pollutant in POLLUTANTS)
_NORMAL_INTERQUARTILE_RANGE = 1.349
_MIN_STDDEV = 0.05
# Added before the log transform, so a change from 1 to 3 isn't treated as a tripling.
_NOISE_FLOOR = 5
_QUANTILE_ACCURACY = 100
# With only two sensors that disagree, either could be the faulty one.
_MIN_STATIONS_FOR_MAJORITY = 3
_BASELINE_BYTES_PER_STATION = 1500


def find_likely_faults(
    hours: DataFrame, min_score: float = DEFAULT_FAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of ``score_readings`` with a fault score of at least ``min_score``."""
    return score_readings(hours).filter(F.col("fault_score") >= min_score)


def score_readings(hours: DataFrame) -> DataFrame:
    """Return each sensor's hourly values with a ``fault_score`` and most likely ``fault_type``."""
    num_partitions = choose_num_partitions(hours)
    hourly_df = _aggregate_hourly_values(hours, num_partitions)
    stations_df = broadcast_if_small(_summarize_stations(hourly_df))
    peer_gaps_df = _with_peer_gaps(
        null_safe_join(hourly_df, stations_df, STATION_COLUMNS)
    )
    log_levels = {
        f"{sensor}_level": _log_level(f"{sensor}_value") for sensor in _SENSORS
    }
    by_station_df = peer_gaps_df.repartition(num_partitions, "station_id").withColumns(
        log_levels
    )
    # Estimate the baselines' size: measuring it needs a separate job that can't reuse the shuffles above.
    can_broadcast = stations_df.count() * _BASELINE_BYTES_PER_STATION <= BROADCAST_BYTES
    baselines_df = _compute_baselines(by_station_df).hint(
        "broadcast" if can_broadcast else "merge"
    )
    scored_df = (
        _with_history(by_station_df)
        .join(baselines_df, ["station_id", "sensor"])
        .withColumn("history_score", F.abs(_z_score("own_gap", "own_gap")))
        .withColumn("peer_score", F.abs(_z_score("peer_gap", "peer_gap")))
    )

    jump_score = F.coalesce(F.least("history_score", "peer_score"), F.lit(0.0))
    offset_score = F.greatest(
        _z_score("floor", "peer_gap"), -_z_score("ceiling", "peer_gap")
    )
    # Convert the probability of this many consecutive repeats to a comparable z-score.
    frozen_score = F.sqrt(-2 * F.col("repeats") * F.log("repeat_rate"))
    is_negative = F.col("value") < 0
    fault_score = F.when(is_negative, NEGATIVE_VALUE_SCORE).otherwise(
        F.greatest(jump_score, frozen_score, offset_score)
    )
    fault_type = (
        F.when(is_negative, "negative")
        .when(frozen_score > jump_score, "frozen")
        .when(
            offset_score >= F.least(jump_score, F.lit(DEFAULT_FAULT_THRESHOLD)),
            "offset",
        )
        .when(F.coalesce("own_gap", "peer_gap") < 0, "dip")
        .otherwise("spike")
    )
    return scored_df.join(
        stations_df.select("station_id", *STATION_COLUMNS), "station_id"
    ).select(
        *STATION_COLUMNS,
        F.get(F.lit(list(LABELS)), F.col("sensor")).alias("pollutant"),
        clock.hour_start("hour").alias("hour_start"),
        "value",
        (F.exp(_log_level("value") - F.col("own_gap")) - _NOISE_FLOOR).alias(
            "recent_value"
        ),
        "history_score",
        "peer_score",
        (F.col("repeats") + 1).cast("long").alias("hours_unchanged"),
        fault_score.alias("fault_score"),
        fault_type.alias("fault_type"),
    )


def _log_level(col_name: str) -> Column:
    value = F.col(col_name)
    return F.when(value > 0, F.log(value + _NOISE_FLOOR))


def _aggregate_hourly_values(hours: DataFrame, num_partitions: int) -> DataFrame:
    """Return each station's maximum non-zero values per hour, partitioned by city and hour."""
    return (
        hours.withColumn("hour", clock.epoch_hours())
        .repartition(num_partitions, *CITY_COLUMNS, "hour")
        .groupBy(*STATION_COLUMNS, "hour")
        .agg(
            *(
                F.max(F.nullifzero(p.average)).alias(f"{p.prefix}_value")
                for p in POLLUTANTS
            )
        )
    )


def _summarize_stations(hourly_df: DataFrame) -> DataFrame:
    """Compute each station's mean log levels and add a surrogate key for cheaper sorting."""
    means = (
        F.avg(_log_level(f"{sensor}_value")).alias(f"{sensor}_mean")
        for sensor in _SENSORS
    )
    stations_df = hourly_df.groupBy(*STATION_COLUMNS).agg(*means)
    return stations_df.withColumn("station_id", F.monotonically_increasing_id())


def _with_peer_gaps(hourly_df: DataFrame) -> DataFrame:
    """Return each sensor's value and the gap between its demeaned log level and its peers'."""
    city_hour_window = Window.partitionBy("key_hash", *CITY_COLUMNS, "hour")
    deviations = {
        f"{name}_swing": _log_level(f"{name}_value") - F.col(f"{name}_mean")
        for name in _SENSORS
    }
    city_stats = {
        f"{sensor}_{name}": agg_func(f"{sensor}_swing").over(city_hour_window)
        for sensor in _SENSORS
        for name, agg_func in {
            "sum": F.sum,
            "count": F.count,
            "min": F.min,
            "max": F.max,
        }.items()
    }
    return (
        hourly_df.withColumns(
            {"key_hash": F.xxhash64(*CITY_COLUMNS, "hour"), **deviations}
        )
        .withColumns(city_stats)
        .select(
            "station_id",
            "hour",
            *(f"{sensor}_value" for sensor in _SENSORS),
            *(
                _has_enough_peers(sensor).alias(f"{sensor}_has_majority")
                for sensor in _SENSORS
            ),
            *(_peer_gap(sensor).alias(f"{sensor}_gap") for sensor in _SENSORS),
        )
    )


def _has_enough_peers(sensor: str) -> Column:
    return F.col(f"{sensor}_count") >= _MIN_STATIONS_FOR_MAJORITY


def _peer_gap(sensor: str) -> Column:
    """Subtract the mean peer deviation, trimming the city's most extreme, which may be faulty."""
    deviation, total, count, lowest, highest = (
        F.col(f"{sensor}_{name}") for name in ("swing", "sum", "count", "min", "max")
    )
    outlier = F.when((highest + lowest) * count > 2 * total, highest).otherwise(lowest)
    can_trim = _has_enough_peers(sensor) & (deviation != outlier)
    trimmed_mean = F.when(
        can_trim, F.try_divide(total - deviation - outlier, count - 2)
    )
    return deviation - F.coalesce(
        trimmed_mean, F.try_divide(total - deviation, count - 1)
    )


def _with_history(hourly_df: DataFrame) -> DataFrame:
    """Apply ``sensor_history.readings`` per station. Group size is bounded at one row per hour."""
    return hourly_df.groupBy("station_id").applyInArrow(
        lambda station: sensor_history.readings(_SENSORS, station),
        sensor_history.READINGS_SCHEMA,
    )


def _compute_baselines(hourly_df: DataFrame) -> DataFrame:
    """Compute each sensor's gap quartiles and repeat rate. The quartiles exclude stuck values."""

    def build_baseline(sensor: str) -> Column:
        repeats = F.col(f"{sensor}_repeats")

        def compute_quartiles(gap_name: str) -> Column:
            valid_gap = F.when(repeats < 2, F.col(f"{sensor}_{gap_name}"))
            return F.percentile_approx(valid_gap, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)

        return F.struct(
            compute_quartiles("own_gap").alias("own_gap_quartiles"),
            compute_quartiles("peer_gap").alias("peer_gap_quartiles"),
            ((F.count_if(repeats == 1) + 1) / (F.count_if(repeats == 0) + 2)).alias(
                "repeat_rate"
            ),
        ).alias(sensor)

    columns = (
        f"{s}_{name} {data_type}"
        for s in _SENSORS
        for name, data_type in BASELINE_COLUMNS.items()
    )
    schema = ", ".join(["station_id BIGINT", *columns])
    sensors = ((F.lit(index), sensor) for index, sensor in enumerate(_SENSORS))
    return (
        hourly_df.groupBy("station_id")
        .applyInArrow(
            lambda station: sensor_history.pivot_baseline_columns(_SENSORS, station),
            schema,
        )
        .groupBy("station_id")
        .agg(*map(build_baseline, _SENSORS))
        .select("station_id", stack_rows(sensors, "sensor", "habits"))
        .select("station_id", "sensor", "habits.*")
    )


def _z_score(col_name: str, gap_name: str) -> Column:
    """Compute the robust z-score of ``col_name`` from the sensor's ``gap_name`` quartiles."""
    lower, median, upper = (F.get(f"{gap_name}_quartiles", index) for index in range(3))
    stddev = F.greatest(
        (upper - lower) / _NORMAL_INTERQUARTILE_RANGE, F.lit(_MIN_STDDEV)
    )
    return (F.col(col_name) - median) / stddev
