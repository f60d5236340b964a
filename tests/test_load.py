from collections import defaultdict
from datetime import timedelta
from hashlib import md5

import pytest
from airstrata.plans.archive import archive_superseded
from airstrata.queries import bronze
from tests import brute_force
from tests.support import (
    NOON,
    assert_same_rows,
    make_document,
    read_rows,
    make_record,
    table,
    values,
)

VALID_DOCUMENT = make_document(make_record())
LATER = NOON + timedelta(hours=1)


def get_loaded_file_names(warehouse) -> list[str]:
    return [name for (name,) in values(warehouse.raw_aqi.read(), "_stg_file_name")]


def assert_unique_ids(df):
    ids = [row_id for (row_id,) in values(df, "id")]
    assert None not in ids and len(set(ids)) == len(ids)


def test_load_matches_brute_force(spark, data_dir):
    valid_files = filter(brute_force.is_good, read_rows(data_dir, "stage_files"))
    expected = [
        (*brute_force.raw_envelope(f), len(brute_force.parse_envelope(f).records))
        for f in valid_files
    ]
    result = bronze.bronze_load(spark, data_dir)
    assert_same_rows(result.drop("id").collect(), expected)
    assert_unique_ids(result)


def test_stream_ingest_matches_brute_force(spark, data_dir):
    valid_files = filter(brute_force.is_good, read_rows(data_dir, "stage_files"))
    result = bronze.bronze_stream_ingest(spark, data_dir)
    assert_same_rows(result.collect(), map(brute_force.raw_envelope, valid_files))


def test_append_matches_brute_force(spark, data_dir):
    raw_rows = read_rows(data_dir, "raw_aqi")
    files = read_rows(data_dir, "stage_files")
    result = bronze.bronze_append_new_files(spark, data_dir)
    existing_rows = [
        (row["id"], row["id"], *(row[name] for name in result.columns[2:]))
        for row in raw_rows
    ]
    appended_df = result.filter("old_id IS NULL")
    assert_same_rows(result.filter("old_id IS NOT NULL").collect(), existing_rows)
    assert_same_rows(
        appended_df.drop("id", "old_id").collect(),
        map(brute_force.raw_envelope, brute_force.find_new_files(files, raw_rows)),
    )
    assert min(values(appended_df, "id"))[0] > max(row["id"] for row in raw_rows)
    assert_unique_ids(result)


def test_hourly_runs_match_brute_force(spark, data_dir):
    files_by_hour = defaultdict(list)
    for file in read_rows(data_dir, "stage_files"):
        files_by_hour[
            file["last_modified"].replace(minute=0, second=0, microsecond=0)
        ].append(file)
    expected, total_rows = [], 0
    for hour, files in sorted(files_by_hour.items()):
        invalid_names = [
            file["file_name"] for file in files if not brute_force.is_good(file)
        ]
        appended_count = 0 if invalid_names else len(files)
        total_rows += appended_count
        status = "aborted" if invalid_names else "committed"
        first_invalid = min(invalid_names, default=None, key=str.encode)
        expected.append(
            (
                hour,
                len(files),
                len(invalid_names),
                first_invalid,
                status,
                appended_count,
                total_rows,
            )
        )
    assert_same_rows(
        bronze.bronze_hourly_load_runs(spark, data_dir).collect(), expected
    )
