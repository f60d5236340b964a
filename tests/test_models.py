import math
import random
from collections.abc import Callable
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from airstrata.columns import AVERAGES, STATION_COLUMNS, TIME_COLUMN
from airstrata.functions import clock
from airstrata.layers.views import aggregate_daily_city_aqi
from airstrata.models import faults, forecast, imputation, profiles
from airstrata.queries import models
from airstrata.queries.models import TRAINING_CUTOFF
from airstrata.sources.inputs import Inputs
from tests.support import NOON, assert_same_rows, run_duckdb_query, table, values

HOUR = timedelta(hours=1)
BEFORE_CUTOFF = f"{TIME_COLUMN} < TIMESTAMP_NTZ '{TRAINING_CUTOFF}'"
HOURLY_AQI_SUBQUERY = """(
    SELECT *, greatest(pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg) AS aqi
    FROM station_hours WHERE greatest(pm25_avg, pm10_avg) > 0
        AND len(list_filter([so2_avg, no2_avg, nh3_avg, co_avg, o3_avg], lambda v: v <> 0)) > 1)"""


@pytest.fixture
def hours(spark, sample_dir):
    return Inputs(spark, sample_dir).table("station_hours")


def mean(df, expression: str) -> float:
    return float(df.selectExpr(f"avg({expression})").first()[0])


def triple_values_from(df, start_ts, columns=AVERAGES):
    should_scale = F.col(TIME_COLUMN) >= clock.timestamp_literal(start_ts)
    return df.withColumns(
        {c: F.col(c) * F.when(should_scale, 3).otherwise(1) for c in columns}
    )


def test_forecast_rows_and_labels_match_duckdb(spark, data_dir):
    result = models.station_aqi_forecast(spark, data_dir)
    expected = run_duckdb_query(
        data_dir,
        f"""SELECT *, max(aqi) OVER (PARTITION BY country, state, city, station ORDER BY origin
                RANGE BETWEEN INTERVAL 6 HOURS FOLLOWING AND INTERVAL 6 HOURS FOLLOWING)
            FROM (SELECT country, state, city, station,
                      date_trunc('hour', index_record_ts)::TIMESTAMP AS origin, max(aqi) AS aqi
                  FROM {HOURLY_AQI_SUBQUERY} WHERE index_record_ts >= '2024-01-01' GROUP BY ALL)""",
    )
    assert_same_rows(result.drop("predicted_aqi").collect(), expected.fetchall())
    assert all(0 <= value < math.inf for (value,) in values(result, "predicted_aqi"))


def test_forecast_beats_persistence_baseline(hours):
    result = forecast.station_forecast(hours, TRAINING_CUTOFF)
    model_mae = mean(result, "abs(predicted_aqi - actual_aqi)")
    baseline_mae = mean(result, "abs(current_aqi - actual_aqi)")
    assert model_mae < 0.85 * baseline_mae


def test_bad_day_warning_rows_and_labels_match_duckdb(spark, data_dir):
    result = models.city_bad_day_warning(spark, data_dir)
    expected = run_duckdb_query(
        data_dir,
        f"""SELECT *, 150 < max(aqi) OVER (PARTITION BY country, state, city ORDER BY day
                RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 1 DAY FOLLOWING)
            FROM (SELECT country, state, city, index_record_ts::DATE AS day, avg(aqi) AS aqi
                  FROM {HOURLY_AQI_SUBQUERY} WHERE index_record_ts >= '2024-01-01' GROUP BY ALL)""",
    )
    assert_same_rows(result.drop("probability").collect(), expected.fetchall())
    assert all(0 <= value <= 1 for (value,) in values(result, "probability"))


def test_bad_day_warning_beats_historical_base_rate(hours):
    result = forecast.bad_day_warning(hours, TRAINING_CUTOFF)
    base_rate = mean(
        aggregate_daily_city_aqi(hours.filter(BEFORE_CUTOFF)), "int(mean_aqi > 150)"
    )
    model_brier_score = mean(result, "pow(probability - int(next_day_bad), 2)")
    baseline_brier_score = mean(result, f"pow({base_rate} - int(next_day_bad), 2)")
    assert model_brier_score < 0.6 * baseline_brier_score


@pytest.mark.parametrize("days_after_cutoff", [0, 4])
def test_forecasts_do_not_leak_future_data(hours, days_after_cutoff):
    perturbation_start = TRAINING_CUTOFF + timedelta(days=days_after_cutoff + 1)
    for model, origin_column, columns in (
        (forecast.station_forecast, "origin_hour", (*STATION_COLUMNS, "predicted_aqi")),
        (forecast.bad_day_warning, "reading_day", ("city", "probability")),
    ):
        is_earlier = F.col(origin_column) < clock.timestamp_literal(perturbation_start)
        original_rows, perturbed_rows = (
            values(
                model(df, TRAINING_CUTOFF).filter(is_earlier), origin_column, *columns
            )
            for df in (hours, triple_values_from(hours, perturbation_start))
        )
        assert original_rows
        assert_same_rows(perturbed_rows, original_rows)


def test_imputation_rows_match_duckdb(spark, data_dir):
    result = models.pm25_imputation_model(spark, data_dir)
    expected = run_duckdb_query(
        data_dir,
        """SELECT index_record_ts, country, state, city, station, pm10_avg, pm25_avg, pm25_avg <= 0
           FROM station_hours WHERE index_record_ts >= '2024-01-01' AND pm10_avg > 0""",
    )
    assert_same_rows(result.drop("estimated_pm25").collect(), expected.fetchall())
    assert all(0 <= value < math.inf for (value,) in values(result, "estimated_pm25"))


def test_imputation_beats_mean_baseline_without_target_leakage(hours):
    result = imputation.estimate_pm25(hours, TRAINING_CUTOFF)
    training_mean = mean(
        hours.filter(f"{BEFORE_CUTOFF} AND pm25_avg > 0 AND pm10_avg > 0"), "pm25_avg"
    )
    measured_df = result.filter("NOT is_missing")
    model_mae = mean(measured_df, "abs(estimated_pm25 - pm25_avg)")
    baseline_mae = mean(measured_df, f"abs({training_mean} - pm25_avg)")
    assert model_mae < 0.4 * baseline_mae

    perturbed_df = imputation.estimate_pm25(
        triple_values_from(hours, TRAINING_CUTOFF, ["pm25_avg"]), TRAINING_CUTOFF
    )
    estimate_columns = (TIME_COLUMN, *STATION_COLUMNS, "estimated_pm25")
    assert_same_rows(
        values(perturbed_df, *estimate_columns), values(result, *estimate_columns)
    )


@pytest.mark.parametrize("earlier_hours", [0, 1, 7, 60])
def test_models_handle_short_or_constant_history(spark, earlier_hours):
    rows = [{TIME_COLUMN: TRAINING_CUTOFF + n * HOUR} for n in range(-earlier_hours, 1)]
    df = table(spark, "station_hours", rows)
    assert values(
        forecast.station_forecast(df, TRAINING_CUTOFF), "round(predicted_aqi)"
    ) == [(10,)]
    assert values(
        forecast.bad_day_warning(df, TRAINING_CUTOFF), "probability < 0.01"
    ) == [(True,)]
    assert values(
        imputation.estimate_pm25(df, TRAINING_CUTOFF), "round(estimated_pm25)"
    ) == [(10,)]


def test_pollutant_shares_match_duckdb(spark, data_dir):
    means_sql = ", ".join(f"coalesce(avg({c}) FILTER ({c} > 0), 0)" for c in AVERAGES)
    keys_sql = ", ".join(STATION_COLUMNS)
    station_means = run_duckdb_query(
        data_dir, f"SELECT {keys_sql}, {means_sql} FROM station_hours GROUP BY ALL"
    )
    expected = [
        (*row[:4], *(m / sum(row[4:]) for m in row[4:]))
        for row in station_means.fetchall()
    ]
    result = models.station_profile_clusters(spark, data_dir)
    assert_same_rows(result.drop("cluster").collect(), expected)


def test_four_clusters_explain_over_40_percent_of_variance(hours):
    rows = np.array(
        values(profiles.cluster_stations(hours), "cluster", *profiles.SHARE_COLUMNS)
    )
    clusters, shares = rows[:, 0], rows[:, 1:]
    inertia = sum(
        shares[clusters == c].var(axis=0).sum() * (clusters == c).sum()
        for c in range(4)
    )
    assert set(clusters) == {0, 1, 2, 3}
    assert inertia < 0.6 * shares.var(axis=0).sum() * len(shares)


def test_clustering_groups_identical_profiles_and_excludes_all_zero_stations(spark):
    rows = [
        {"station": "A"},
        {"station": None},
        {"station": "C", **dict.fromkeys(AVERAGES, 0)},
    ]
    clusters_df = profiles.cluster_stations(table(spark, "station_hours", rows))
    assert values(clusters_df, "station", "cluster") == [(None, 0), ("A", 0)]


def detect_injected_faults(
    spark, inject_fault: Callable[[str, int, int], float]
) -> set[tuple]:
    """Return the faults detected in four simulated stations with a city-wide event at hour 50."""
    rng, rows = random.Random(4), []
    for hour in range(400):
        city_level = 100 * math.exp(0.4 * math.sin(hour / 9)) * (6 if hour == 50 else 1)
        for station, site_factor in (("A", 1), ("B", 2), ("C", 0.5), ("D", 1.3)):
            level = inject_fault(
                station,
                hour,
                round(city_level * site_factor * rng.lognormvariate(0, 0.08)),
            )
            only_pm10 = {**dict.fromkeys(AVERAGES, 0), "pm10_avg": round(level)}
            rows.append(
                {TIME_COLUMN: NOON + hour * HOUR, "station": station, **only_pm10}
            )
    faults_df = faults.find_likely_faults(table(spark, "station_hours", rows))
    return {
        (station, (hour_start - NOON) // HOUR, fault_type)
        for station, hour_start, fault_type in values(
            faults_df, "station", "hour_start", "fault_type"
        )
    }


def test_detects_sensor_faults_and_ignores_city_wide_event(spark):
    def inject_fault(station: str, hour: int, level: int) -> int:
        if station == "D" and 300 <= hour < 320:
            return 130
        return {("A", 100): 999, ("B", 150): 3, ("C", 200): -4}.get(
            (station, hour), level
        )

    flagged = detect_injected_faults(spark, inject_fault)
    frozen_faults = {("D", hour, "frozen") for hour in range(301, 320)}
    assert flagged - frozen_faults == {
        ("A", 100, "spike"),
        ("B", 150, "dip"),
        ("C", 200, "negative"),
    }
    assert len(flagged & frozen_faults) >= 14


def test_detects_post_gap_spikes_sustained_offsets_and_slow_drift(spark):
    def inject_fault(station: str, hour: int, level: int) -> float:
        if station == "A":
            return (
                0
                if hour == 99 or 120 <= hour < 140
                else 999 if hour in (100, 140) else level
            )
        if station == "B" and 200 <= hour < 220:
            return 8 * level
        return level * 1.03 ** max(0, hour - 340) if station == "C" else level

    flagged = detect_injected_faults(spark, inject_fault)
    offset_faults = {("B", hour, "offset") for hour in range(200, 220)}
    drift_faults = {fault for fault in flagged if fault[0] == "C" and fault[1] > 340}
    assert flagged - drift_faults == {
        ("A", 100, "spike"),
        ("A", 140, "spike"),
        *offset_faults,
    }
    assert set(range(380, 400)) <= {hour for _, hour, _ in drift_faults}


def test_fault_rate_is_low_on_sample_data(hours):
    fault_rate = mean(
        faults.score_readings(hours),
        f"int(fault_score >= {faults.DEFAULT_FAULT_THRESHOLD})",
    )
    assert 0 < fault_rate < 0.03
