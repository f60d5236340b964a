"""Scalability tests: tasks, shuffles and file listings must stay small as tables grow. All data is synthetic."""

import math
import re
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from airstrata.audits import stage as stage_audits
from airstrata.columns import TIME_COLUMN
from airstrata.functions import documents
from airstrata.layers import gold, silver
from airstrata.models import faults
from airstrata.operators import grouping, joins
from airstrata.queries import bronze
from airstrata.reports import network, reshaping, stations
from airstrata.sources.paths import SharedPath
from airstrata.streaming import ingest, live
from airstrata.streaming.replay import replay
from tests.support import (
    NOON,
    get_physical_plan,
    make_document_with_aqi,
    table,
    upload,
    values,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


@pytest.fixture
def written(monkeypatch) -> list[tuple[str, str, dict]]:
    """Record the path, physical plan and options of each subsequent Parquet write."""
    original_write = DataFrameWriter.parquet
    writes = []

    def record_write(writer: DataFrameWriter, path: str, **options):
        writes.append((path, get_physical_plan(writer._df), options))
        return original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return writes


@pytest.fixture
def sources(monkeypatch) -> list[str]:
    """Record the source formats that subsequent batch and streaming reads pass to ``format``."""
    formats = []
    for reader in (DataFrameReader, DataStreamReader):

        def record_format(self, source: str, original=reader.format):
            formats.append(source)
            return original(self, source)

        monkeypatch.setattr(reader, "format", record_format)
    return formats


@pytest.fixture
def two_rows_per_task(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 2, raising=False)


def get_shuffle_partition_counts(plan: str) -> list[int]:
    return [
        int(count)
        for count in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)
    ]


def assert_repartitioned_first(plan: str, partition_counts: list[int]) -> None:
    assert get_shuffle_partition_counts(plan) == partition_counts
    assert not re.search("Aggregate|Sort", plan.rpartition("Exchange")[2])


def make_forty_hour_df(spark, name: str, **fields) -> DataFrame:
    return table(
        spark, name, [{TIME_COLUMN: NOON + n * HOUR, **fields} for n in range(40)]
    )


def upload_many(stage_dir, count: int) -> None:
    for n in range(count):
        upload(stage_dir, f"{n:03}.json", make_document_with_aqi(NOON, 100 + n))


def test_directory_listing_uses_bounded_py4j_calls(spark, tmp_path, monkeypatch):
    names = {f"by_day={n}" for n in range(200)} | {"a, b 100%20é"}
    for name in names:
        (tmp_path / name).mkdir()
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    original_send = client.send_command

    def record_command(command: str, *args, **kwargs):
        commands.append(command)
        return original_send(command, *args, **kwargs)

    assert SharedPath(spark, str(tmp_path / "by_day=0")).children() == []
    monkeypatch.setattr(client, "send_command", record_command)
    assert sorted(SharedPath(spark, str(tmp_path)).children()) == sorted(names)
    assert sum(command.startswith("c\n") for command in commands) < 20


def test_only_late_records_are_joined_with_state(spark, warehouse, inbox, spy):
    def run_batch(*readings: tuple) -> None:
        rows = [
            {TIME_COLUMN: event_time, "pollutant_avg": value}
            for event_time, value in readings
        ]
        stream_df = inbox(table(spark, "pollutant_readings", rows))
        live.start_city_pollutants(warehouse, stream_df).awaitTermination()

    run_batch((NOON, "10"), (NOON + HOUR, "7"))
    joined_hours = spy(live, "broadcast_if_small", "hour_start")
    run_batch((NOON, "10"), (NOON, "20"), (NOON + DAY, "5"), (NOON + DAY, "5"))
    assert joined_hours == [{NOON}]
    hourly_counts = values(
        live.city_pollutants_table(warehouse).read(), "hour_start", "readings"
    )
    assert hourly_counts == [(NOON, 2), (NOON + HOUR, 1), (NOON + DAY, 1)]


def test_ingest_resumes_from_log_after_failure(
    warehouse, stage, stage_dir, sources, fail_writes
):
    upload_many(stage_dir, 2)
    upload(stage_dir, "withdrawn.json", make_document_with_aqi(NOON, 50))
    with fail_writes(warehouse.raw_aqi):
        ingest.ingest_stage(warehouse, stage)
    (stage_dir / "withdrawn.json").unlink()
    upload(
        stage_dir, "late.json.gz", make_document_with_aqi(NOON, 50), NOON - 900 * DAY
    )
    for _ in range(2):
        ingest.ingest_stage(warehouse, stage)
    expected_files = [("000.json",), ("001.json",), ("late.json.gz",)]
    assert values(warehouse.raw_aqi.read(), "_stg_file_name") == expected_files
    assert values(warehouse.file_history.read(), "file_name") == expected_files
    assert "binaryFile" not in sources


def test_fault_scoring_does_not_checkpoint_readings(spark, spy):
    levels = {0: 10, 1: 30, 2: 0, 3: 20, 4: 20, 5: -1, 6: 40, 13: 40}
    rows = [
        {TIME_COLUMN: NOON + n * HOUR, "co_avg": value} for n, value in levels.items()
    ]
    hourly_df = table(spark, "station_hours", rows)
    checkpoint_row_counts = spy(type(hourly_df), "checkpoint", "count(*)")
    scores_df = faults.score_readings(hourly_df).filter("pollutant = 'CO'")
    actual = values(scores_df, "hour_start", "value", "hours_unchanged", "recent_value")
    assert checkpoint_row_counts == [{1}]
    assert [row[1:3] for row in actual] == list(
        zip((10, 30, 20, 20, -1, 40, 40), (1, 1, 1, 2, 1, 1, 1))
    )
    is_twenty = [
        recent_value and math.isclose(recent_value, 20) for *_, recent_value in actual
    ]
    assert is_twenty == [None, None, None, True, None, True, None]


def test_stuck_sensor_detection_sizes_partitions_by_row_count(spark, two_rows_per_task):
    runs_df = network.find_stuck_sensor_runs(make_forty_hour_df(spark, "station_hours"))
    assert_repartitioned_first(get_physical_plan(runs_df), [20, 20])
    assert values(runs_df, "hours") == [(40,)] * 7


def test_exposure_aqi_sizes_partitions_by_row_count(spark, two_rows_per_task):
    exposure_df = stations.exposure_aqi(make_forty_hour_df(spark, "station_hours"))
    assert_repartitioned_first(get_physical_plan(exposure_df), [20, 20])
    assert values(exposure_df, "aqi") == [(0,)] * 15 + [(10,)] * 25


def test_replay_writes_batches_without_partition_by(spark, warehouse, written):
    started_streams = []

    def start_query(stream_df: DataFrame):
        started_streams.append(stream_df)
        return live.start_alerts(warehouse, stream_df)

    replay(
        table(spark, "station_hours", [{"co_avg": 301}, {"co_avg": 450}]),
        TIME_COLUMN,
        start_query,
    )
    batch_write_options = [
        options for path, _, options in written if "/waiting" in path
    ]
    assert batch_write_options and not any(
        "partitionBy" in options for options in batch_write_options
    )
    assert len(started_streams) == 1
    assert values(live.alerts_table(warehouse).read(), "peak_aqi") == [(450,)]


def test_preview_partition_count_is_bounded_for_many_small_files(
    spark, odd_dir, stage_dir, settings
):
    settings({"spark.sql.files.openCostInBytes": "4m"})
    upload_many(stage_dir, 600)
    preview_df = bronze.stage_envelope_preview(spark, odd_dir, str(stage_dir))
    assert values(preview_df, "count_if(readable)") == [(600,)]
    assert preview_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_micro_batch_is_repartitioned_before_sorting(
    spark, warehouse, inbox, written, two_rows_per_task
):
    stream_df = inbox(
        make_forty_hour_df(spark, "pollutant_readings", pollutant_avg="5")
    )
    live.start_station_hour_aqi(warehouse, stream_df).awaitTermination()
    (snapshot_plan,) = [plan for path, plan, _ in written if "/snapshot-" in path]
    assert_repartitioned_first(snapshot_plan, [20])
    assert values(live.wide_table(warehouse).accepted.read(), "pm10_avg") == [(5,)] * 40


def test_interpolation_sizes_partitions_by_row_count(spark, two_rows_per_task):
    interpolated_df = reshaping.interpolate(
        make_forty_hour_df(spark, "pollutant_readings", pollutant_avg="5")
    )
    assert_repartitioned_first(get_physical_plan(interpolated_df), [20, 20])
    assert values(interpolated_df, "value", "source") == [(5, "measured")] * 40


def test_transpose_sizes_partitions_by_row_count(spark, two_rows_per_task):
    hourly_df = silver.transpose(
        make_forty_hour_df(spark, "pollutant_readings", pollutant_avg="5")
    )
    assert_repartitioned_first(get_physical_plan(hourly_df), [20])
    assert values(hourly_df, "pm10_text") == [("5",)] * 40


def test_executors_clean_up_restored_stage_but_not_user_stage(
    spark, stage_dir, tmp_path, monkeypatch
):
    content = make_document_with_aqi(NOON, 50).encode()
    names = [*(f"feed{n % 2}/{n}.json" for n in range(40)), "_top.json", "long" * 80]
    files_df = table(
        spark,
        "stage_files",
        [{"file_name": name, "content": content} for name in names],
    )
    files_df.write.parquet(str(tmp_path / "stage_files.parquet"))
    original_discard = SharedPath.discard
    remaining_file_counts = {}

    def record_discard(path: SharedPath) -> None:
        folder = Path(path.uri().removeprefix("file:"))
        if folder.name.startswith("stage-"):
            remaining_file_counts[folder] = sum(
                entry.is_file() for entry in folder.rglob("*")
            )
        original_discard(path)

    monkeypatch.setattr(SharedPath, "discard", record_discard)
    loaded_df = bronze.bronze_load(spark, str(tmp_path))
    assert values(loaded_df, "_stg_file_name") == [(name,) for name in sorted(names)]
    upload_many(stage_dir, 2)
    assert (
        bronze.stage_envelope_preview(spark, str(tmp_path), str(stage_dir)).count() == 2
    )
    assert [
        (count, folder.exists()) for folder, count in remaining_file_counts.items()
    ] == [(0, False)]
    assert len(list(stage_dir.iterdir())) == 2


def test_preview_quotes_numbers_only_when_formatting_matters(spark, monkeypatch):
    def run_preview(*payloads: str) -> list[tuple]:
        rows = [
            {"file_name": f"{n}.json", "content": payload.encode()}
            for n, payload in enumerate(payloads)
        ]
        preview_df = stage_audits.envelope_preview(table(spark, "stage_files", rows))
        columns = ("file_name", "readable", "record_count", "json_version")
        return [row[1:] for row in values(preview_df, *columns)]

    quoting_cases = {
        '{"version": 2.10, "total": 1}': (True, 1, "2.10"),
        '{"version": -0, "total": "1"}': (True, 1, "-0"),
        '{"version": "2", "total": 1.0}': (True, None, "2"),
        '{"version": "2", "total": 1e2}': (True, None, "2"),
        '{"version": "2", "total": 1, "size": ' + "9" * 2000 + "}": (True, 1, "2"),
        '{"version": "2", "total": 1}, 2': (False, None, None),
    }
    assert run_preview(*quoting_cases) == list(quoting_cases.values())
    monkeypatch.setattr(
        documents, "quote_numbers", lambda json: F.raise_error(F.col(json))
    )
    fast_path_rows = run_preview(
        make_document_with_aqi(NOON, 50), '{"version": "2.10", "total": "7"}'
    )
    assert fast_path_rows == [(True, 3, "2.1"), (True, 7, "2.10")]


def test_partition_count_is_capped_for_large_splits(spark):
    assert grouping.choose_num_partitions(spark.range(0, 410_000_000, 1, 16)) == 200


def test_partition_count_can_exceed_cap_for_small_splits(spark, two_rows_per_task):
    assert grouping.choose_num_partitions(spark.range(0, 1000, 1, 250)) == 250


def build_city_hours(spark, rows: list[dict]) -> DataFrame:
    hourly_df = table(spark, "station_hours", rows)
    dimensions = gold.build_date_dimension(hourly_df), gold.build_location_dimension(
        hourly_df
    )
    return gold.city_hours(gold.build_fact_table(hourly_df), *dimensions)


def test_facts_are_pre_aggregated_by_city_before_single_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    city_hours_df = build_city_hours(
        spark, [{"latitude": Decimal(n), "co_avg": n} for n in range(4)]
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)#\S+, (\w+)", get_physical_plan(city_hours_df)
    )
    assert shuffle_keys == [("hour", "city_id")]
    assert values(city_hours_df, "city", "fact_rows", "co_avg") == [("Avon", 4, 2)]


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_high_fanout_shared_and_unnamed_locations_count_in_every_city(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    cities = ["Avon", *(f"Town {n}" for n in range(9))]
    high_fanout_rows = [
        {"city": city, "latitude": Decimal(0), "co_avg": 36} for city in cities
    ]
    shared_location_rows = [{}, {}, {"country": None, "state": None, "city": None}]
    city_hours_df = build_city_hours(
        spark,
        [
            *high_fanout_rows,
            *shared_location_rows,
            {"city": "Nowhere", "latitude": None},
        ],
    )
    assert re.search(
        r"Exchange hashpartitioning\(hour#\S+, location_id",
        get_physical_plan(city_hours_df),
    )
    expected = [
        (None, 3, 10),
        ("Avon", 13, 30),
        *((city, 10, 36) for city in cities[1:]),
    ]
    assert values(city_hours_df, "city", "fact_rows", "co_avg") == expected


def test_empty_fact_table_returns_no_city_hours(spark):
    assert values(build_city_hours(spark, [])) == []
