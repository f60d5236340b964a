"""Cross-check every query that can be expressed in SQL against its DuckDB reference query."""

import pytest

from airstrata.operators import joins
from airstrata.queries import catalog, cross_checks
from tests.support import assert_same_rows, run_duckdb_query, get_physical_plan


def assert_matches_sql(result_df, name: str, data_dir: str) -> None:
    expected = run_duckdb_query(data_dir, cross_checks.statement(name))
    assert result_df.columns == expected.columns
    expected_rows = expected.fetchall()
    assert expected_rows, "the tables must give the query something to find"
    assert_same_rows(result_df.collect(), expected_rows)


@pytest.mark.parametrize("name", cross_checks.names())
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(catalog.QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_reading_conflicts",
        "gold_city_hour_refresh",
        "location_key_conflicts",
        "restatement_impact",
        "station_peer_outliers",
        "superseded_station_loss",
    ],
)
def test_results_match_with_broadcast_joins_disabled(
    spark, odd_dir, settings, monkeypatch, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    result_df = catalog.QUERIES[name](spark, odd_dir)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    ["latest_file_per_reading_time", "pollution_hotspot_regions", "stage_listing"],
)
def test_results_match_after_shuffle_output_loss(spark, odd_dir, name):
    result_df = catalog.QUERIES[name](spark, odd_dir)
    result_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(result_df, name, odd_dir)
