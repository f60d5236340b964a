"""Test streaming jobs against mid-batch failures, restarts, late data and duplicate rows."""

from datetime import timedelta

import pytest

from airstrata.columns import TIME_COLUMN
from airstrata.layers import gold
from airstrata.sources.periods import Grain
from airstrata.sources.warehouse import Warehouse
from airstrata.streaming import ingest, live
from airstrata.streaming.replay import split_into_batches
from tests.support import (
    NOON,
    make_document_with_aqi,
    list_parquet_files,
    table,
    values,
)

HOUR = timedelta(hours=1)
YEAR = timedelta(days=365)


@pytest.fixture
def feed(spark, inbox, fail_writes):
    """Return a function that runs a job on a batch, fails its ``output`` write and restarts it."""

    def run_with_restart(
        start_query, warehouse, output, input_name: str, rows: list[dict]
    ) -> None:
        stream = inbox(table(spark, input_name, rows))
        with fail_writes(output):
            start_query(warehouse, stream).awaitTermination()
        start_query(warehouse, stream).awaitTermination()

    return run_with_restart


def make_raw_row(raw_id: int, load_ts, aqi: int, **fields) -> dict:
    document = make_document_with_aqi(NOON, aqi, **fields)
    return {"id": raw_id, "_stg_file_load_ts": load_ts, "json_data": document}


def test_silver_merge(spark, warehouse, feed, inbox):
    def merge(*rows):
        feed(
            ingest.start_silver_merge,
            warehouse,
            warehouse.station_hours,
            "raw_aqi",
            list(rows),
        )
        return values(warehouse.station_hours.read(), "station", "pm10_avg", "raw_id")

    assert merge(make_raw_row(1, NOON, 50, station="Gone")) == [("Gone", 50, 1)]
    assert merge(make_raw_row(2, NOON + YEAR, 60)) == [("Mill", 60, 2)]

    files = list_parquet_files(f"{warehouse.root}/silver")
    stale_df = table(
        spark,
        "raw_aqi",
        [make_raw_row(3, NOON + HOUR, 70), make_raw_row(2, NOON + YEAR, 60)],
    )
    ingest.start_silver_merge(warehouse, inbox(stale_df)).awaitTermination()
    assert list_parquet_files(f"{warehouse.root}/silver") == files
    assert values(warehouse.raw_aqi.read(), "id") == [(1,), (2,), (3,)]
    assert values(warehouse.clean_aqi.read(), "raw_id") == [(2,)] * 3


def test_current_documents(warehouse, feed):
    output = live.current_documents_table(warehouse)
    for row in (make_raw_row(1, NOON + HOUR, 50), make_raw_row(2, NOON, 60)):
        feed(live.start_current_documents, warehouse, output, "raw_aqi", [row])
    assert values(output.read(), "raw_id", "records_found", "documents_seen") == [
        (1, 3, 2)
    ]


def test_station_hour_is_aggregated_quarantined_and_restored(warehouse, feed):
    output = live.wide_table(warehouse)

    def process_batch(**averages):
        rows = [
            {"pollutant_id": pollutant_id, "pollutant_avg": avg}
            for pollutant_id, avg in averages.items()
        ]
        feed(
            live.start_station_hour_aqi,
            warehouse,
            output.accepted,
            "pollutant_readings",
            rows,
        )
        return values(output.accepted.read(), "aqi"), output.quarantined.read().count()

    assert process_batch(PM10="80", SO2="5") == ([(0,)], 0)
    assert process_batch(CO="5", NH3="-") == ([], 1)
    assert process_batch(NH3="90") == ([(90,)], 0)


def test_city_pollutants_deduplicate_records(warehouse, feed):
    output = live.city_pollutants_table(warehouse)
    for rows in (
        [{"pollutant_avg": "10"}, {TIME_COLUMN: NOON + YEAR, "pollutant_avg": "1"}],
        [{"pollutant_avg": "10", "state": "East Coast"}, {"pollutant_avg": "20.0"}],
    ):
        feed(live.start_city_pollutants, warehouse, output, "pollutant_readings", rows)
    assert values(output.read(), "readings", "mean_value", "max_value") == [
        (1, 1, 1),
        (2, 15, 20),
    ]


def test_latest_readings_ignore_late_and_missing_values(warehouse, feed):
    output = live.latest_readings_table(warehouse)
    for rows in (
        [{"pollutant_avg": "9"}, {"pollutant_avg": "57"}],
        [
            {TIME_COLUMN: NOON - HOUR, "pollutant_avg": "99"},
            {TIME_COLUMN: NOON + HOUR, "pollutant_avg": "NA"},
        ],
    ):
        feed(live.start_latest_readings, warehouse, output, "pollutant_readings", rows)
    assert values(output.read(), TIME_COLUMN, "value") == [(NOON, 57)]


def test_duplicate_batch_adds_no_state_and_aggregates_only_its_keys(
    spark, warehouse, inbox, spy
):
    def process_batch(*stations: str) -> None:
        rows = [{"station": name, "pollutant_avg": "5"} for name in stations]
        stream = inbox(table(spark, "pollutant_readings", rows))
        live.start_station_hour_aqi(warehouse, stream).awaitTermination()

    process_batch("Mill", "Dock")
    state_files = list_parquet_files(f"{warehouse.root}/operations/state")
    aggregated_stations = spy(gold, "wide_table", "station")
    process_batch("Mill")
    assert aggregated_stations == [{"Mill"}]
    assert list_parquet_files(f"{warehouse.root}/operations/state") == state_files
    assert values(live.wide_table(warehouse).accepted.read(), "station") == [
        ("Dock",),
        ("Mill",),
    ]


def test_state_is_compacted_after_append_threshold(
    spark, warehouse, inbox, monkeypatch
):
    monkeypatch.setattr(live, "APPENDS_BEFORE_COMPACTION", 2)
    for pollutant_id, value in (
        ("PM10", "80"),
        ("SO2", "5"),
        ("CO", "6"),
        ("PM10", "70"),
    ):
        rows = [{"pollutant_id": pollutant_id, "pollutant_avg": value}]
        stream = inbox(table(spark, "pollutant_readings", rows))
        live.start_station_hour_aqi(warehouse, stream).awaitTermination()
    state_path = f"{warehouse.root}/operations/state/station_hour_aqi"
    assert (
        len(list_parquet_files(state_path))
        == spark.read.parquet(state_path).count()
        == 2
    )
    station_hours_df = live.wide_table(warehouse).accepted.read()
    assert values(station_hours_df, "so2_avg", "co_avg", "aqi") == [(5, 6, 80)]


def test_single_sensor_batch_rewrites_one_bucket(spark, warehouse, inbox):
    output = live.latest_readings_table(warehouse)

    def process_and_list_files(num_stations: int, value: str) -> set:
        rows = [
            {"station": str(n), "pollutant_avg": value} for n in range(num_stations)
        ]
        stream = inbox(table(spark, "pollutant_readings", rows))
        live.start_latest_readings(warehouse, stream).awaitTermination()
        return list_parquet_files(output.path)

    assert len(process_and_list_files(40, "1") - process_and_list_files(1, "2")) == 1
    assert values(output.read(), "value") == [(1,)] * 39 + [(2,)]


def test_one_alert_per_day_with_hourly_partitions(spark, tmp_path, feed):
    warehouse = Warehouse(spark, str(tmp_path / "hourly"), Grain.HOUR)
    output = live.alerts_table(warehouse)
    raised_timestamps = set()
    for rows in (
        [{"co_avg": 301}, {"co_avg": 300, "station": "Calm"}],
        [{TIME_COLUMN: NOON - HOUR, "co_avg": 450, "station": None}],
    ):
        feed(live.start_alerts, warehouse, output, "station_hours", rows)
        raised_timestamps.update(values(output.read(), "raised_at"))
    assert len(raised_timestamps) == 1
    alerts = values(output.read(), "first_time", "last_time", "peak_aqi", "stations")
    assert alerts == [(NOON - HOUR, NOON, 450, 2)]


@pytest.mark.parametrize(
    "times", [[], [None], [NOON] * 5, [None, *(NOON + n * HOUR for n in range(9))]]
)
def test_split_into_batches_emits_each_row_once_in_time_order(spark, times):
    df = spark.createDataFrame(list(enumerate(times)), "id long, at timestamp_ntz")
    emitted_times = [
        ts
        for batch_df in split_into_batches(df, "at")
        for ts, _ in values(batch_df, "at", "id")
    ]
    assert sorted(emitted_times, key=str) == sorted(times, key=str)
    assert list(filter(None, emitted_times)) == list(filter(None, times))
