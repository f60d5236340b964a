import gzip
import hashlib
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from airstrata.queries import bronze
from airstrata.sources import stage_tasks
from airstrata.sources.inputs import Inputs
from tests import brute_force
from tests.support import (
    NOON,
    assert_same_rows,
    get_physical_plan,
    read_rows,
    upload,
    values,
)


def test_listing_includes_empty_nested_and_hidden_files_but_skips_temp_files(
    stage, stage_dir
):
    later = NOON + timedelta(seconds=90)
    upload(stage_dir, "top 100%.json", "{}")
    upload(stage_dir, "feed/2024/01/empty.json", "", later)
    upload(stage_dir, "feed/.part", "{")
    upload(stage_dir, "_logs/upload.json", "{}")
    upload(stage_dir, f"feed/{stage_tasks.TEMP_FILE_PREFIX}1", "{")
    assert values(stage.listing(), "file_name", "last_modified", "size_bytes") == [
        ("_logs/upload.json", NOON, 2),
        ("feed/.part", NOON, 1),
        ("feed/2024/01/empty.json", later, 0),
        ("top 100%.json", NOON, 2),
    ]


def test_missing_stage_reads_as_empty(stage):
    assert values(stage.read()) == []


def test_upload_times_use_session_time_zone(stage, stage_dir, settings):
    settings({"spark.sql.session.timeZone": "Asia/Kolkata"})
    upload(stage_dir, "a.json", "{}")
    assert values(stage.listing(), "last_modified") == [(NOON + timedelta(hours=5.5),)]


def test_restored_files_round_trip(spark, stage, odd_dir):
    files_df = Inputs(spark, odd_dir).table("stage_files")
    assert stage.restore(files_df) == files_df.count()
    stage.restore(files_df)
    assert values(stage.read()) == values(files_df)


def test_regular_files_are_read_without_python_workers(stage, stage_dir):
    contents = {"a, b 100%20.json": "1", "day=1/é#+.json": "2", "empty.json": ""}
    for name, content in contents.items():
        upload(stage_dir, name, content)
    files_df = stage.read().selectExpr("file_name", "string(content)")
    assert "Arrow" not in get_physical_plan(files_df)
    assert dict(values(files_df)) == contents


def test_read_files_splits_batches_by_byte_size(stage_dir, monkeypatch):
    monkeypatch.setattr(stage_tasks, "_BATCH_BYTES", 4)
    for name in "abcde":
        upload(stage_dir, name, name * 2)
    paths = stage_tasks.pa.record_batch({"path": list("abcde"), "size_bytes": [2] * 5})
    batches = stage_tasks.read_files(f"file:{stage_dir}", [paths])
    contents = [batch["content"].to_pylist() for batch in batches]
    assert contents == [[b"aa", b"bb"], [b"cc", b"dd"], [b"ee"]]


def test_gunzip_splits_batches_by_decompressed_size(monkeypatch):
    monkeypatch.setattr(stage_tasks, "_BATCH_BYTES", 2000)
    archives = stage_tasks.pa.array([gzip.compress(b"a" * 1000)] * 5)
    assert [len(batch) for batch in stage_tasks.gunzip([archives])] == [2, 2, 1]


@pytest.fixture
def files(data_dir) -> list[dict]:
    return read_rows(data_dir, "stage_files")


def test_envelope_preview(spark, data_dir, files):
    def build_preview(file: dict) -> tuple:
        envelope = brute_force.parse_envelope(file)
        if envelope is None:
            return (False, None, None, None, None)
        return (
            True,
            *envelope[:3],
            None if envelope.records is None else len(envelope.records),
        )

    expected = [
        (file["file_name"], file["last_modified"], *build_preview(file))
        for file in files
    ]
    assert_same_rows(bronze.stage_envelope_preview(spark, data_dir).collect(), expected)


def test_validation_reports_all_errors(spark, data_dir, files):
    expected = [
        (file["file_name"], error, error != "total_mismatch")
        for file in files
        for error in brute_force.get_validation_errors(file)
    ]
    assert_same_rows(bronze.stage_file_validation(spark, data_dir).collect(), expected)


def test_dry_run_matches_brute_force(spark, data_dir, files):
    raw_rows = read_rows(data_dir, "raw_aqi")
    versions_by_ts = defaultdict(list)
    outcomes = {}
    for row in raw_rows:
        upload_time, name = (
            row["_stg_file_load_ts"] or datetime.min,
            row["_stg_file_name"] or "",
        )
        versions_by_ts[row["index_record_ts"]].append(
            (upload_time, name.encode(), False, row["id"])
        )
    published_ids = {
        record_ts: max(versions)[-1] for record_ts, versions in versions_by_ts.items()
    }
    loaded_files = {(row["_stg_file_name"], row["_stg_file_md5"]) for row in raw_rows}
    for file in files:
        name = file["file_name"]
        record_ts = (
            brute_force.parse_envelope(file).time if brute_force.is_good(file) else None
        )
        is_loaded = (name, hashlib.md5(file["content"]).hexdigest()) in loaded_files
        outcomes[name] = (
            record_ts,
            "skipped" if is_loaded else "superseded" if record_ts else "bad",
            None,
        )
        if record_ts and not is_loaded:
            versions_by_ts[record_ts].append(
                (file["last_modified"], name.encode(), True, name)
            )
    for record_ts, versions in versions_by_ts.items():
        *_, is_staged, name = max(versions)
        if is_staged:
            outcome = "replaces" if record_ts in published_ids else "adds"
            outcomes[name] = (record_ts, outcome, published_ids.get(record_ts))
    expected = [(name, *outcome) for name, outcome in outcomes.items()]
    assert_same_rows(bronze.stage_load_dry_run(spark, data_dir).collect(), expected)


def test_feed_health_matches_brute_force(spark, data_dir, files):
    uploads_by_feed_day = defaultdict(list)
    for file in files:
        folder, separator, _ = file["file_name"].partition("/")
        uploads_by_feed_day[
            folder if separator else None, file["last_modified"].date()
        ].append(file)

    def compute_health_metrics(uploads: list[dict]) -> tuple:
        valid_files = list(filter(brute_force.is_good, uploads))
        timestamps = [brute_force.parse_envelope(file).time for file in valid_files]
        delays = [
            int((f["last_modified"] - ts).total_seconds())
            for f, ts in zip(valid_files, timestamps)
        ]
        total_bytes = sum(len(file["content"]) for file in uploads)
        return (
            len(uploads),
            total_bytes,
            len(uploads) - len(valid_files),
            len(set(timestamps)),
            max(delays, default=None),
        )

    expected = [
        (*feed_day, *compute_health_metrics(uploads))
        for feed_day, uploads in uploads_by_feed_day.items()
    ]
    assert_same_rows(bronze.feed_health_by_day(spark, data_dir).collect(), expected)
