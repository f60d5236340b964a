import os
from contextlib import ExitStack, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from airstrata.session import changed_settings, get_local_session
from airstrata.sources.stage import Stage
from airstrata.sources.table import Table
from airstrata.sources.warehouse import Warehouse
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    catalog_dir = str(tmp_path_factory.mktemp("catalog"))
    session = get_local_session(
        8, {"spark.driver.memory": "4g", "spark.sql.warehouse.dir": catalog_dir}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistically sized sample, large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small edge-case tables with many nulls, ties, duplicates and malformed values."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stage_dir(tmp_path) -> Path:
    return tmp_path / "the stage"


@pytest.fixture
def stage(spark, stage_dir) -> Stage:
    return Stage(spark, str(stage_dir))


@pytest.fixture
def settings(spark):
    """Return a function that overrides Spark session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def fail_writes(monkeypatch):
    """Return a context manager that simulates a crash on writing a table and expects the error."""

    @contextmanager
    def inject_write_failure(table: Table):
        original_write = DataFrameWriter.parquet

        def patched_write(writer: DataFrameWriter, path: str, **options):
            if Path(table.path).is_relative_to(path):
                raise RuntimeError("killed by the test")
            return original_write(writer, path, **options)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", patched_write)
            with pytest.raises(Exception, match="killed by the test"):
                yield

    return inject_write_failure


@pytest.fixture
def spy(monkeypatch):
    """Return a helper that records an expression's distinct values in each result of a function."""

    def install_spy(module, name: str, expression: str) -> list[set]:
        original, calls = getattr(module, name), []

        def wrapper(*args) -> DataFrame:
            result_df = original(*args)
            calls.append(
                {value for (value,) in result_df.selectExpr(expression).collect()}
            )
            return result_df

        monkeypatch.setattr(module, name, wrapper)
        return calls

    return install_spy


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a function that appends rows to a source directory and returns a stream over it."""
    source_dir = str(tmp_path / "inbox")

    def append_batch(df: DataFrame) -> DataFrame:
        df.coalesce(1).write.mode("append").parquet(source_dir)
        return spark.readStream.schema(df.schema).parquet(source_dir)

    return append_batch
