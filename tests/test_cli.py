from datetime import timedelta

import pytest

from airstrata.cli import main
from airstrata.queries.catalog import QUERIES
from airstrata.sources.periods import Grain
from airstrata.sources.warehouse import Warehouse
from tests.support import NOON, make_document_with_aqi, table, upload, values

DAY = timedelta(days=1)


@pytest.fixture
def folders(warehouse, stage_dir) -> list[str]:
    upload(stage_dir, "good.json", make_document_with_aqi(NOON, 80))
    upload(stage_dir, "bad.json", "<html>")
    return ["--warehouse", warehouse.root, "--stage", str(stage_dir)]


def test_sql_command_queries_refreshed_warehouse(spark, folders, tmp_path):
    statement = """
        SELECT c.aqi, r.json_data:records[0].city::string, prominent_index(1, 2, 3, 4, 5, 6, 7),
               (SELECT count(*) FROM stage WHERE NOT readable)
        FROM city_hour c JOIN raw_aqi r ON r.index_record_ts = c.measurement_time"""
    aliased_statement = (
        f"SELECT * FROM ({statement}) AS answer(aqi, city, label, unreadable)"
    )
    assert main(["refresh", *folders]) == 0
    assert (
        main(["sql", *folders, "--output", str(tmp_path / "out"), aliased_statement])
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "out"))) == [(80, "Avon", "O3", 1)]


def test_strict_refresh_reports_malformed_file(folders, capsys):
    assert main(["refresh", "--strict", *folders]) == 1
    assert "bad.json" in capsys.readouterr().err


def test_hourly_load_records_run_history(warehouse, folders):
    assert main(["load", "--on-error", "abort-hour", *folders]) == 0
    assert values(warehouse.load_runs.read(), "status") == [("aborted",)]


def test_queries_are_listed_and_run_by_name(odd_dir, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert main(["query", "city_aqi_trend", "--data", odd_dir]) == 0
    assert "slope_per_year" in capsys.readouterr().out


def test_named_reports_run_against_warehouse(spark, warehouse, folders, tmp_path):
    output_path = str(tmp_path / "out")
    assert main(["refresh", *folders]) == 0
    assert (
        main(
            [
                "query",
                "station_current_aqi",
                "--data",
                warehouse.root,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(output_path), "station", "aqi") == [("Mill", 80)]


def test_full_refresh_preserves_restatements(spark, warehouse, folders, tmp_path):
    corrections_path = str(tmp_path / "corrections")
    table(spark, "restated_hours", [{"restated_at": NOON, "co_avg": 55}]).write.parquet(
        corrections_path
    )
    assert main(["refresh", *folders]) == 0
    assert main(["restate", "--warehouse", warehouse.root, corrections_path]) == 0
    assert values(warehouse.city_hour.read(), "aqi") == [(55,)]
    assert main(["refresh", "--full", *folders]) == 0
    assert values(warehouse.aqi_wide.read(), "aqi", "restated_at") == [(55, NOON)]


def test_gold_tables_and_reports_use_latest_version(
    spark, stage_dir, folders, tmp_path
):
    warehouse = Warehouse(spark, folders[1], Grain.HOUR)

    def run_and_collect_aqi(*command: str) -> set[tuple]:
        assert main(command) == 0
        report_df = QUERIES["station_current_aqi"](spark, warehouse.root)
        downstream_dfs = (
            report_df,
            warehouse.aqi_wide.read(),
            warehouse.city_day.read(),
        )
        return {row for df in downstream_dfs for row in values(df, "aqi") or [()]}

    corrections_path = str(tmp_path / "corrections")
    output_path = str(tmp_path / "out")
    restated_df = table(
        spark, "restated_hours", [{"restated_at": NOON + DAY, "co_avg": 300}]
    )
    restated_df.write.parquet(corrections_path)
    assert run_and_collect_aqi("refresh", "--grain", "hour", *folders) == {(80,)}
    assert run_and_collect_aqi("restate", *folders[:2], corrections_path) == {(300,)}

    impact_df = QUERIES["restatement_impact"](spark, warehouse.root)
    assert values(impact_df, "mean_aqi_before", "mean_aqi_after") == [(80, 300)]
    assert (
        main(["history", *folders[:2], "--as-of", str(NOON), "--output", output_path])
        == 0
    )
    assert values(spark.read.parquet(output_path), "aqi", "valid_to") == [
        (80, NOON + DAY)
    ]

    upload(stage_dir, "newer.json", make_document_with_aqi(NOON, 55), NOON + 2 * DAY)
    assert run_and_collect_aqi("refresh", *folders) == {(55,)}
    assert run_and_collect_aqi("archive", *folders[:2], "--retention", "0") == {(55,)}
    assert values(warehouse.raw_aqi.read(), "_stg_file_name") == [("newer.json",)]


def test_stage_checks_run_against_stage_directory(folders, stage_dir, capsys):
    assert main(["load", *folders]) == 0
    upload(stage_dir, "_resent.json", make_document_with_aqi(NOON, 55), NOON + DAY)
    for name, expected in {
        "stage_listing": "_resent.json",
        "stage_envelope_preview": "good.json",
        "stage_file_validation": "unreadable",
        "stage_load_status": "waiting",
        "stage_load_dry_run": "replaces",
        "feed_health_by_day": "2024-01-03",
    }.items():
        assert main(["query", name, "--data", *folders[1:]]) == 0
        assert expected in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no --stage"):
        main(["query", "city_aqi_trend", "--data", *folders[1:]])


def test_ingest_loads_each_file_once_including_hidden_and_corrected(
    warehouse, stage_dir, folders
):
    assert main(["ingest", *folders]) == 0
    file_names = ["_b.json", "_backfill/c.json", "bad.json"]
    for name in file_names:
        upload(stage_dir, name, make_document_with_aqi(NOON, 70), NOON + DAY)
    assert main(["ingest", *folders]) == 0
    loaded_files = values(warehouse.raw_aqi.read(), "_stg_file_name")
    assert loaded_files == [(name,) for name in (*file_names, "good.json")]
