"""Shared Spark helpers for the corpus operators: join keys, UDFs and checkpoints."""

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from airstrata.session import changed_settings
from airstrata.sources.scratch import eager_checkpoint

ARROW_BATCH_BYTES = 4 * 2**20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, applying ``use_small_batches`` to the session as a side effect."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest")
    )


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a top-level column."""
    temp_col = get_unused_column_name(df, "fields")
    nested_df = df.withColumn(temp_col, struct)
    fields = nested_df.schema[temp_col].dataType.names
    return nested_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def make_text_udf(
    func: Callable[[str], Any], result_type: str
) -> Callable[[str], Column]:
    """Create an Arrow UDF that applies ``func`` to each text.

    Nulls are treated as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([func(text.as_py() or "") for text in texts], arrow_type)

    return lambda column: F.arrow_udf(apply, spark_type)(F.make_valid_utf8(column))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes for the rest of the session.

    Spark's default is 64 MiB, and the JVM and each Python worker hold several copies of a batch.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, which a plain broadcast omits."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(value)))


class _Pickled(bytes):
    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files."""
    with changed_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return eager_checkpoint(df.select("*"))
