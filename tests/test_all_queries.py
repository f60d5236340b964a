"""Invariants that every query in the catalog must satisfy."""

import re
from collections.abc import Callable
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from airstrata.queries.catalog import QUERIES
from airstrata.sources.inputs import SCHEMAS
from tests.support import get_physical_plan

QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"
FORBIDDEN_OPERATORS_PATTERN = "Cartesian|NestedLoopJoin|BatchEvalPython"


@pytest.fixture(scope="module")
def empty_dir(odd_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        schema = pq.read_schema(f"{odd_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module", params=QUERIES)
def query_name(request) -> str:
    return request.param


def run_and_inspect(job: Callable[[], DataFrame]) -> tuple[DataFrame, set[str]]:
    """Return a job's result and any forbidden operators in its result, write or checkpoint plans."""
    forbidden_operators = set()

    def inspect_plan(df: DataFrame) -> DataFrame:
        forbidden_operators.update(
            re.findall(
                FORBIDDEN_OPERATORS_PATTERN,
                df._jdf.queryExecution().sparkPlan().toString(),
            )
        )
        return df

    def inspect_and_write(
        writer: DataFrameWriter, *args, original=DataFrameWriter.parquet, **kwargs
    ):
        inspect_plan(writer._df)
        return original(writer, *args, **kwargs)

    original_checkpoint = ClassicDataFrame.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", inspect_and_write)
        patch.setattr(
            ClassicDataFrame,
            "checkpoint",
            lambda df: original_checkpoint(inspect_plan(df)),
        )
        return inspect_plan(job()), forbidden_operators


@pytest.fixture(scope="module")
def inspected(spark, empty_dir, query_name) -> tuple[DataFrame, set[str]]:
    return run_and_inspect(lambda: QUERIES[query_name](spark, empty_dir))


@pytest.fixture
def result(inspected) -> DataFrame:
    return inspected[0]


def test_schema_matches_documentation(query_name, result):
    section = QUERY_DOCS_PATH.read_text().split(f"### {query_name}\n\n")[1]
    _description, documented_schema, *_ = section.split("\n\n")
    actual_schema = "; ".join(
        f"{', '.join(name for name, _ in columns)}: {sql_type}"
        for sql_type, columns in groupby(result.dtypes, key=itemgetter(1))
    )
    assert actual_schema.split() == documented_schema.split()


def test_plans_have_no_cross_joins_or_row_udfs(inspected):
    assert inspected[1] == set()


@pytest.mark.parametrize("name", ["stream_city_hour_pollutants"])
def test_data_dependent_plans_have_no_cross_joins_or_row_udfs(spark, odd_dir, name):
    assert run_and_inspect(lambda: QUERIES[name](spark, odd_dir))[1] == set()


def test_detects_cross_join_in_write_plan(spark, warehouse):
    pairs_df = spark.range(2).crossJoin(spark.range(2).toDF("other"))
    assert run_and_inspect(lambda: warehouse.publish("pairs", pairs_df))[1] == {
        "NestedLoopJoin"
    }


def test_empty_input_returns_empty_result(result):
    assert result.collect() == []


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("load_lag_by_day", "json_data"),
        ("stage_load_status", "json_data"),
        ("nearest_stations", "pm25_avg"),
        ("station_reporting_gaps", "latitude"),
        ("approx_city_percentiles", "pollutant_max"),
    ],
)
def test_scans_prune_unused_columns(spark, odd_dir, name, unread):
    assert unread not in get_physical_plan(QUERIES[name](spark, odd_dir))
