from collections import Counter
from datetime import timedelta
from operator import itemgetter

import pytest

from airstrata.audits import star
from airstrata.columns import AVERAGES, COORDINATE_COLUMNS, STATION_COLUMNS, TIME_COLUMN
from airstrata.layers import gold as layer
from airstrata.layers import restatements
from airstrata.plans import writes
from airstrata.queries import gold
from tests import brute_force
from tests.support import NOON, assert_same_rows, read_rows, table, values

PLACE = (*COORDINATE_COLUMNS, *STATION_COLUMNS)
DAY = timedelta(days=1)


def assert_key(df, key: str, *columns: str):
    """Assert that the key is non-null and maps one-to-one to the values of the given columns."""
    rows = set(values(df, key, *columns))
    assert len(rows) == len({row[0] for row in rows}) == len({row[1:] for row in rows})
    assert all(row[0] is not None for row in rows)


def test_fact_table_rows_and_keys(spark, data_dir):
    fact_df = gold.gold_air_quality_fact(spark, data_dir)
    hourly_rows = read_rows(data_dir, "station_hours")
    projected_rows = [
        [row[name] for name in (TIME_COLUMN, *COORDINATE_COLUMNS, *AVERAGES)]
        for row in hourly_rows
    ]
    expected = [(*row, *brute_force.score(row[3:])) for row in projected_rows]
    assert_same_rows(
        fact_df.drop("aqi_id", "date_id", "location_id").collect(), expected
    )
    assert_key(fact_df, "aqi_id", TIME_COLUMN, *COORDINATE_COLUMNS)
    assert_key(fact_df, "date_id", TIME_COLUMN)
    assert_key(fact_df, "location_id", *COORDINATE_COLUMNS)


def test_dimension_keys_match_fact_foreign_keys(spark, data_dir):
    fact_df = gold.gold_air_quality_fact(spark, data_dir)
    date_df = gold.gold_date_dim(spark, data_dir)
    location_df = gold.gold_location_dim(spark, data_dir)
    expected_locations = {
        tuple(row[name] for name in PLACE)
        for row in read_rows(data_dir, "station_hours")
    }
    assert_same_rows(values(location_df, *PLACE), expected_locations)
    assert set(values(fact_df, "date_id", TIME_COLUMN)) == set(
        values(date_df, "date_id", "measurement_time")
    )
    location_columns = ("location_id", *COORDINATE_COLUMNS)
    assert set(values(fact_df, *location_columns)) == set(
        values(location_df, *location_columns)
    )


def test_last_hour_is_23_in_wide_table_and_24_in_date_dimension(spark):
    hourly_df = table(spark, "station_hours", [{TIME_COLUMN: NOON.replace(hour=23)}])
    assert values(layer.wide_table(hourly_df), "aqi_day", "aqi_hour") == [(2, 23)]
    assert values(layer.build_date_dimension(hourly_df), "aqi_day", "aqi_hour") == [
        (2, 24)
    ]


def test_facts_without_coordinates_are_reported(spark, warehouse):
    rows = [{}, {"station": "Twin"}, {"latitude": None}, {"longitude": None}]
    writes.write_star(warehouse, table(spark, "station_hours", rows))
    writes.write_city_hours(warehouse)
    assert values(warehouse.city_hour.read(), "city", "fact_rows") == [("Avon", 2)]
    assert values(warehouse.unplaced_facts.read()) == [(NOON, 2)]


def test_integrity_report_detects_orphan_facts(spark):
    dimension_source_df = table(spark, "station_hours", [{}])
    hourly_df = table(
        spark,
        "station_hours",
        [{}, {"latitude": None}, {TIME_COLUMN: NOON.replace(hour=13)}],
    )
    report_df = star.build_integrity_report(
        layer.build_fact_table(hourly_df),
        layer.build_date_dimension(dimension_source_df),
        layer.build_location_dimension(dimension_source_df),
    )
    assert values(report_df, "facts", "orphan_facts") == [(3, 2)]


def test_location_changes_match_brute_force(spark, data_dir):
    hourly_rows = read_rows(data_dir, "station_hours")
    restated_rows = read_rows(data_dir, "restated_hours")
    latest_restated_at = dict(
        sorted((row[TIME_COLUMN], row["restated_at"]) for row in restated_rows)
    )
    current_rows = [
        row for row in hourly_rows if row[TIME_COLUMN] not in latest_restated_at
    ]
    current_rows += [
        row
        for row in restated_rows
        if row["restated_at"] == latest_restated_at[row[TIME_COLUMN]]
    ]
    before, after = (
        Counter(map(itemgetter(*PLACE), rows)) for rows in (hourly_rows, current_rows)
    )

    def classify_change(location: tuple) -> str:
        return (
            "added"
            if location not in before
            else "kept" if location in after else "removed"
        )

    result_df = gold.gold_location_dim_refresh(spark, data_dir)
    expected = [
        (*location, classify_change(location), before[location], after[location])
        for location in before | after
    ]
    assert_same_rows(result_df.drop("location_id").collect(), expected)
    assert_key(result_df, "location_id", *COORDINATE_COLUMNS)
