import shutil
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from airstrata.plans.backlog import Backlog
from airstrata.sources import scratch
from airstrata.sources.paths import SharedPath
from airstrata.sources.periods import Grain
from airstrata.sources.quarantine import ValidatedTable
from airstrata.sources.rewrite import finish_rewrite, rewrite
from airstrata.sources.table import Table
from tests.support import NOON, get_physical_plan, list_parquet_files, values

SCHEMA = StructType().add("index_record_ts", "timestamp_ntz").add("value", "long")
NEXT_DAY = NOON + timedelta(days=1)


@pytest.fixture
def days(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "days"), SCHEMA, Grain.DAY)
    table.append(spark.createDataFrame([(NOON, 1), (NEXT_DAY, 2)], SCHEMA))
    return table


@pytest.mark.parametrize(
    ("grain", "period"),
    [
        (Grain.HOUR, 2024010212),
        (Grain.DAY, 20240102),
        (Grain.MONTH, 202401),
        (Grain.ALL, 0),
    ],
)
def test_append_writes_rows_to_expected_partition(spark, tmp_path, grain, period):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, grain)
    assert values(table.read()) == []
    assert (
        table.append(spark.createDataFrame([(NOON, 1)], SCHEMA))
        == table.periods()
        == {period}
    )
    assert values(table.read([period, 7])) == [(NOON, 1)]


def test_partition_overwrite_preserves_files_in_other_partitions(spark, days):
    other_partition_files = list_parquet_files(f"{days.path}/by_day=20240103")
    days.replace(spark.createDataFrame([(NOON, 3)], SCHEMA), [20240102])
    assert values(days.read()) == [(NOON, 3), (NEXT_DAY, 2)]
    assert other_partition_files <= list_parquet_files(days.path)


def test_overwrite_clears_partitions_without_new_rows(spark, days):
    days.replace(days.read().filter("false"), [20240102])
    assert values(days.read()) == [(NEXT_DAY, 2)]
    days.replace(spark.createDataFrame([(NOON, 3)], SCHEMA))
    assert values(days.read()) == [(NOON, 3)]


@pytest.mark.parametrize("grain", [Grain.DAY, Grain.ALL])
def test_failed_overwrite_preserves_existing_rows(spark, tmp_path, grain):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, grain)
    df = spark.createDataFrame([(NOON, 1), (NEXT_DAY, 2)], SCHEMA)
    table.replace(df)
    failing_df = df.selectExpr(
        "index_record_ts", "IF(value = 2, raise_error('lost'), 9L) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, clustered=True)
    assert values(table.read()) == values(df)


@pytest.mark.parametrize("grain", [Grain.DAY, Grain.ALL])
def test_table_with_order_by_is_written_sorted(spark, tmp_path, grain):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, grain, order_by=["value"])
    table.replace(
        spark.createDataFrame([(NOON, n * 37 % 101) for n in range(101)], SCHEMA)
    )
    files = sorted(list_parquet_files(table.path))
    stored_values = [
        value for file in files for value in pq.read_table(file)["value"].to_pylist()
    ]
    assert stored_values == list(range(101))


def test_small_partitions_are_written_in_parallel_as_one_sorted_file_each(
    spark, tmp_path
):
    table = Table(
        spark, str(tmp_path / "table"), SCHEMA, Grain.DAY, one_row_per_time=True
    )
    hours = [n * 37 % 241 for n in range(241)]
    table.replace(
        spark.createDataFrame([(NOON + timedelta(hours=n), n) for n in hours], SCHEMA)
    )
    files = sorted(list_parquet_files(table.path))
    stored_values = [
        value for file in files for value in pq.read_table(file)["value"].to_pylist()
    ]
    assert stored_values == sorted(hours)
    assert len(files) == len(table.periods()) == 11
    assert len({Path(file).name.split("-")[1] for file in files}) > 1


def test_finish_rewrite_recovers_partition_lost_during_swap(days, fail_writes):
    with fail_writes(days):
        rewrite(days, days.read([20240102]).replace(1, 5), [20240102])
    days.empty([20240102])
    finish_rewrite(days)
    assert values(days.read()) == [(NOON, 5), (NEXT_DAY, 2)]


def test_read_rejects_mismatched_partition_grain(spark, days):
    with pytest.raises(ValueError, match="not partitioned by_month"):
        Table(spark, days.path, SCHEMA, Grain.MONTH).read()


def test_append_does_not_commit_orphaned_task_output(spark, days):
    orphaned_dir = Path(
        days.path, "_temporary", "0", "task_2024_0001_m_000000", "by_day=20240104"
    )
    shutil.copytree(Path(days.path, "by_day=20240102"), orphaned_dir)
    days.append(spark.createDataFrame([(NOON, 3)], SCHEMA))
    assert values(days.read(), "value") == [(1,), (2,), (3,)]


def test_only_unclustered_input_is_shuffled(spark, days):
    def make_multi_day_df(day_offset_expr: str):
        timestamp_expr = f"timestampadd(DAY, {day_offset_expr}, TIMESTAMP_NTZ '{NOON}') AS index_record_ts"
        return spark.range(0, 2000, 1, 20).selectExpr(timestamp_expr, "id AS value")

    clustered_df = make_multi_day_df("id DIV 40")
    unclustered_df = make_multi_day_df("id % 50")
    assert "Exchange" not in get_physical_plan(
        days.arranged(clustered_df, clustered=True)
    )
    days.replace(unclustered_df)
    assert len(list_parquet_files(days.path)) == 50


def test_validated_table_overwrite_clears_stale_accepted_and_quarantined_rows(
    spark, tmp_path
):
    validated_table = ValidatedTable(
        Table(spark, str(tmp_path / "table"), SCHEMA, Grain.DAY), SCHEMA
    )
    df = spark.createDataFrame([(NOON, 1), (NEXT_DAY, 2)], SCHEMA)
    for invalid_value, valid_value in ((1, 2), (2, 1)):
        validated_table.replace(
            df.selectExpr("*", f"value = {invalid_value} AS is_bad")
        )
        assert values(validated_table.accepted.read(), "value") == [(valid_value,)]
        assert values(validated_table.quarantined.read(), "value") == [(invalid_value,)]


def test_snapshot_is_written_to_shared_folder_and_deleted_on_exit(spark):
    shared_uri = SharedPath(spark, scratch.get_shared_folder(spark)).uri()
    with scratch.snapshot(spark.range(3)) as snapshot_df:
        files = [SharedPath(spark, path) for path in snapshot_df.inputFiles()]
        assert values(snapshot_df) == [(0,), (1,), (2,)]
        assert files and all(file.uri().startswith(shared_uri) for file in files)
    assert not any(file.exists() for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def mock_cluster_session(conf: dict) -> Mock:
        return Mock(
            conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
        )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_cluster_session({}))
    assert (
        scratch.get_shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:/work"})
        )
        == "hdfs:/work"
    )


def test_backlog_recovers_from_truncated_write(warehouse):
    backlog = Backlog(warehouse)
    backlog.add(["a", "b"], [1], NEXT_DAY)
    backlog.add(["a"], [2], NOON)
    backlog.clear("b")
    reopened = Backlog(warehouse)
    assert (reopened.periods("a"), reopened.waiting_since("a")) == ({1, 2}, NOON)
    assert reopened.periods("b") == set()

    latest_file = Path(warehouse.root, "operations", "backlog-1.json")
    latest_file.write_bytes(latest_file.read_bytes()[:20])
    assert Backlog(warehouse).periods("b") == {1}
