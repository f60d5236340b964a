"""Helpers for building small test inputs and comparing results. All stations and readings are synthetic."""

import gzip
import json
import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.columns import AVERAGES, TIME_COLUMN
from airstrata.sources.inputs import SCHEMAS
from airstrata.sources.warehouse import Warehouse

NOON = datetime(2024, 1, 2, 12)
DEFAULT_STATION = {
    "country": "Norland",
    "state": "East_Coast",
    "city": "Avon",
    "station": "Mill",
}
DEFAULT_COORDINATES = {"latitude": Decimal("10.5"), "longitude": Decimal("20.25")}

_DEFAULTS = {
    "stage_files": {"last_modified": NOON},
    "raw_aqi": {
        TIME_COLUMN: NOON,
        "json_data": "{}",
        "record_count": 0,
        "json_version": "2.1",
    },
    "pollutant_readings": {
        TIME_COLUMN: NOON,
        **DEFAULT_STATION,
        **DEFAULT_COORDINATES,
        "pollutant_id": "PM10",
    },
    "station_hours": {
        TIME_COLUMN: NOON,
        **DEFAULT_STATION,
        **DEFAULT_COORDINATES,
        **dict.fromkeys(AVERAGES, 10),
    },
    "restated_hours": {
        TIME_COLUMN: NOON,
        **DEFAULT_STATION,
        **DEFAULT_COORDINATES,
        **dict.fromkeys(AVERAGES, 10),
    },
}


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame for the named input table, filling omitted fields with its defaults."""
    return spark.createDataFrame(
        [{**_DEFAULTS[name], **row} for row in rows], SCHEMAS[name]
    )


def make_record(
    time: datetime = NOON, code: str = "PM10", avg: object = "40", **fields
) -> dict:
    return {
        **DEFAULT_STATION,
        "latitude": "10.5",
        "longitude": "20.25",
        "last_update": f"{time:%d-%m-%Y %H:%M:%S}",
        "pollutant_id": code,
        "pollutant_avg": avg,
        **fields,
    }


def make_document(*records: object, **envelope) -> str:
    return json.dumps(
        {"version": "2.1", "total": len(records), "records": records, **envelope}
    )


def make_document_with_aqi(time: datetime, aqi: int, **fields) -> str:
    """Build a JSON document for a single station with the given AQI."""
    levels = {"PM10": aqi, "SO2": 1, "NO2": 1}
    return make_document(
        *(make_record(time, code, level, **fields) for code, level in levels.items())
    )


def upload(stage_dir: Path, name: str, text: str, time: datetime = NOON) -> None:
    """Simulate a feed upload by writing a file to the stage directory."""
    path = stage_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    content = text.encode()
    path.write_bytes(
        gzip.compress(content, mtime=0) if name.endswith(".gz") else content
    )
    os.utime(path, (time.replace(tzinfo=UTC).timestamp(),) * 2)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def values(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the given columns or SQL expressions (all columns by default) as sorted tuples."""
    expressions = [
        F.expr(column) if isinstance(column, str) else column for column in columns
    ]
    return sort_rows(
        map(tuple, (df.select(*expressions) if expressions else df).collect())
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return (
            value is not None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual = sort_rows(map(tuple, actual))
    expected = sort_rows(map(tuple, expected))
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
        assert len(got) == len(wanted)
    assert len(actual) == len(expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted


def run_duckdb_query(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(statement)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def snapshot_warehouse(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Collect the rows of the silver and gold tables, excluding data that depends on load time."""
    return {
        name: values(table.read().drop("raw_id", "_copy_data_ts"))
        for name, table in warehouse.tables().items()
        if Path(table.path).relative_to(warehouse.root).parts[0] in ("silver", "gold")
        and name != "restatements"
    }


def list_parquet_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))
