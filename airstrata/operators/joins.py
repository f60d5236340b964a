"""Join helpers for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.sources.scratch import eager_checkpoint

# Maximum size of a broadcast table on each executor.
BROADCAST_BYTES = 64 * 2**20

# Hash table overhead, in addition to the values themselves.
_BYTES_PER_ROW = 48
_BYTES_PER_COLUMN = 16


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """Materialize and measure one side of a join, and add a broadcast hint if it is small enough.

    Spark can't estimate the size of an aggregate, and would shuffle the large side of the
    join before discovering that it could broadcast. A side larger than ``BROADCAST_BYTES``
    gets a sort-merge join hint instead, which lets Spark split skewed partitions.
    """
    materialized_df = eager_checkpoint(side)
    overhead = _BYTES_PER_ROW + _BYTES_PER_COLUMN * len(materialized_df.columns)
    row_bytes = F.octet_length(F.struct("*").cast("string")) + overhead
    total_bytes = materialized_df.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        F.broadcast(materialized_df)
        if total_bytes <= BROADCAST_BYTES
        else materialized_df.hint("merge")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match.

    Also use this to join a DataFrame to an aggregate of itself. Spark's skew join optimization
    applies only if both sides come directly from a shuffle, and a plain join would reuse the
    aggregate's partitioning instead.
    """
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [F.equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
