from datetime import timedelta

import pytest

from airstrata.errors import BadDataError
from airstrata.layers import gold, silver
from airstrata.plans.medallion import full_refresh, incremental_refresh
from tests.support import (
    NOON,
    snapshot_warehouse,
    make_document_with_aqi,
    list_parquet_files,
    upload,
    values,
)

DAY = timedelta(days=1)


def test_refreshes_are_idempotent(warehouse, stage, stage_dir):
    upload(stage_dir, "a.json", make_document_with_aqi(NOON, 80))
    upload(stage_dir, "bad.json", "<html>")
    full_refresh(warehouse, stage)
    snapshot = snapshot_warehouse(warehouse)
    raw_rows = values(warehouse.raw_aqi.read())
    files = list_parquet_files(warehouse.root)

    incremental_refresh(warehouse, stage)
    assert list_parquet_files(warehouse.root) == files
    full_refresh(warehouse, stage)
    assert (snapshot_warehouse(warehouse), values(warehouse.raw_aqi.read())) == (
        snapshot,
        raw_rows,
    )


def test_resent_file_replaces_rows_for_its_timestamp_without_rewriting_other_days(
    warehouse, stage, stage_dir
):
    upload(stage_dir, "a.json", make_document_with_aqi(NOON, 80, station="Gone"))
    upload(stage_dir, "b.json", make_document_with_aqi(NOON + DAY, 90))
    incremental_refresh(warehouse, stage)
    other_day_files = {
        file
        for file in list_parquet_files(warehouse.root)
        if "by_day=20240103" in str(file)
    }

    upload(stage_dir, "resent.json", make_document_with_aqi(NOON, 70), NOON + 40 * DAY)
    upload(stage_dir, "stale.json", make_document_with_aqi(NOON, 60), NOON - DAY)
    incremental_refresh(warehouse, stage)
    assert values(warehouse.aqi_wide.read(), "station", "aqi") == [
        ("Mill", 70),
        ("Mill", 90),
    ]
    assert values(warehouse.location_dim.read(), "station") == [("Mill",)]
    assert other_day_files <= list_parquet_files(warehouse.root)


def test_incremental_refresh_recomputes_only_changed_data(
    warehouse, stage, stage_dir, spy
):
    later = NOON + timedelta(hours=1)
    upload(stage_dir, "a.json", make_document_with_aqi(NOON, 80))
    upload(
        stage_dir,
        "b.json",
        make_document_with_aqi(later, 90, city="Crewe", latitude="11"),
    )
    incremental_refresh(warehouse, stage)
    derived_files = list_parquet_files(f"{warehouse.root}/silver") | list_parquet_files(
        f"{warehouse.root}/gold"
    )

    upload(stage_dir, "older.json", make_document_with_aqi(NOON, 60), NOON - DAY)
    incremental_refresh(warehouse, stage)
    assert derived_files <= list_parquet_files(warehouse.root)

    flatten_calls = spy(silver, "flatten", "_stg_file_name")
    transpose_calls = spy(silver, "transpose", "index_record_ts")
    upload(stage_dir, "resent.json", make_document_with_aqi(NOON, 70), NOON + DAY)
    incremental_refresh(warehouse, stage)
    assert (flatten_calls, transpose_calls) == ([{"resent.json"}], [{NOON}])

    # A second city now shares the first day's coordinates, so only that city is backfilled.
    city_hours_calls = spy(gold, "city_hours", "concat(city, aqi_day)")
    upload(stage_dir, "c.json", make_document_with_aqi(NOON + DAY, 50, city="Brill"))
    incremental_refresh(warehouse, stage)
    assert city_hours_calls == [{"Avon3", "Brill3"}, {"Brill2"}]
    first_day_rows = values(warehouse.city_hour.read([20240102]), "city", "aqi")
    assert first_day_rows == [("Avon", 70), ("Brill", 70), ("Crewe", 90)]


def test_incremental_refresh_does_not_read_unaffected_partitions(
    warehouse, stage, stage_dir
):
    upload(stage_dir, "a.json", make_document_with_aqi(NOON, 80))
    incremental_refresh(warehouse, stage)
    # Corrupt the first day's files so that reading any of them fails the run.
    for file in list_parquet_files(warehouse.root):
        if "by_day=20240102" in str(file):
            file.write_bytes(b"unreadable")

    upload(
        stage_dir,
        "a.json",
        make_document_with_aqi(NOON + DAY, 90, station="Dock"),
        NOON + DAY,
    )
    incremental_refresh(warehouse, stage)
    assert values(warehouse.city_hour.read([20240103]), "aqi") == [(90,)]
    assert values(warehouse.location_dim.read(), "station") == [("Dock",), ("Mill",)]


def test_location_dim_updates_first_seen_and_drops_unreferenced_locations(
    warehouse, stage, stage_dir
):
    def ingest_and_get_first_seen(
        file_name: str, record_ts, station: str
    ) -> list[tuple]:
        upload(
            stage_dir, file_name, make_document_with_aqi(record_ts, 80, station=station)
        )
        incremental_refresh(warehouse, stage)
        return values(warehouse.location_dim.read(), "station", "first_seen")

    upload(stage_dir, "a.json", make_document_with_aqi(NOON, 80))
    assert ingest_and_get_first_seen("b.json", NOON + DAY, "Mill") == [("Mill", NOON)]
    assert ingest_and_get_first_seen("c.json", NOON, "Dock") == [
        ("Dock", NOON),
        ("Mill", NOON + DAY),
    ]
    assert ingest_and_get_first_seen("d.json", NOON + DAY, "Dock") == [("Dock", NOON)]


def test_failed_strict_refresh_leaves_gold_unchanged(warehouse, stage, stage_dir):
    upload(stage_dir, "a.json", make_document_with_aqi(NOON, 80))
    incremental_refresh(warehouse, stage, strict=True)
    upload(
        stage_dir, "b.json", make_document_with_aqi(NOON, 90, latitude="NA"), NOON + DAY
    )
    with pytest.raises(BadDataError):
        incremental_refresh(warehouse, stage, strict=True)
    assert values(warehouse.aqi_wide.read(), "aqi") == [(80,)]

    incremental_refresh(warehouse, stage)
    non_empty_tables = {
        name for name, rows in snapshot_warehouse(warehouse).items() if rows
    }
    assert non_empty_tables == {
        "quarantined_records",
        "record_versions",
        "hour_versions",
    }
