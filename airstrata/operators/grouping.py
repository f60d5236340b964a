"""Aggregation helpers for long grouping keys and skewed data."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.base import ColumnOrName
from airstrata.operators.joins import null_safe_join

ROWS_PER_TASK = 250_000

_MIN_ROWS_PER_PARTITION = 10_000
# By default, Spark streams shuffle output for up to this many partitions; above it, it sorts in memory first.
_STREAMING_PARTITIONS = 200


class MergeableAggregate(NamedTuple):
    """An aggregate that can merge its own partial results: ``F.sum``, ``F.min`` or ``F.max``."""

    merge: Callable[[ColumnOrName], Column]
    value: ColumnOrName


def choose_num_partitions(rows: DataFrame, count: int | None = None) -> int:
    """Choose a partition count for ``rows`` ahead of an aggregation or sort.

    Spark sizes partitions by bytes on disk, and a reading takes only a few. With tiny groups,
    map-side aggregation holds a whole input split in memory for little benefit. So does a
    shuffle to more than ``_STREAMING_PARTITIONS`` partitions, so that limit is exceeded only if
    every input split is smaller than a partition would be at the limit. Triggers a row count
    unless ``count`` is given.
    """
    count = rows.count() if count is None else count
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(count / ROWS_PER_TASK)
    if num_partitions > _STREAMING_PARTITIONS:
        max_split_rows = (
            rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        num_partitions = max(
            _STREAMING_PARTITIONS,
            min(num_partitions, math.ceil(count / max_split_rows)),
        )
    return max(min(count // _MIN_ROWS_PER_PARTITION + 1, parallelism), num_partitions)


def sorted_aggregate(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, optimized for sort-based aggregates such as a string max.

    Prepending a hash of the keys lets the sort compare one number instead of several long
    strings. The keys stay in the grouping, so a hash collision can't merge two groups.
    """
    hashed_df = rows.withColumn("key_hash", F.xxhash64(*keys))
    return hashed_df.groupBy("key_hash", *keys).agg(*aggregates).drop("key_hash")


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add per-group ``aggregates`` to each row without moving a whole group to one partition.

    Groups are salted by the ``spread_by`` column. Partial aggregates are merged across salts
    and joined back on the keys and salt. ``rows`` is evaluated twice, so it must return the
    same data both times.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    partials_df = salted_df.groupBy(*keys, "salt").agg(
        *(agg.merge(agg.value).alias(name) for name, agg in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    merged_df = partials_df.withColumns(
        {name: agg.merge(name).over(group_window) for name, agg in aggregates.items()}
    )
    return null_safe_join(salted_df, merged_df, [*keys, "salt"]).drop("salt")
