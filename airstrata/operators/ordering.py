"""Ranks and running totals that scale to arbitrarily large groups.

A window function processes each group in a single task. These operators range-partition
the rows by sort order instead, then combine each partition's local result with a one-row
summary of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.base import ColumnOrName
from airstrata.operators.joins import null_safe_join
from airstrata.sources.scratch import eager_checkpoint

_PARTITION_ID_COLUMN = "range_number"


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    descending: bool = False,
    previous: Mapping[str, str] | None = None,
    leading: Mapping[str, str] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Add ``rank`` (1-based, equal for ties) and ``group_rows`` within each group of ``keys``.

    Nulls sort lowest. ``previous`` and ``leading`` map output columns to source columns, read
    from the previous row and the group's first row respectively. ``weight`` names a column of
    positive row counts. All three options require an ordering without ties.
    """
    previous, leading = previous or {}, leading or {}
    sort_columns = [
        F.desc(column) if descending else F.asc(column) for column in order_by
    ]
    partitioned_df = _range_partition(df, *keys, *sort_columns)

    sort_key = F.struct(*order_by)
    first_by, last_by = (F.max_by, F.min_by) if descending else (F.min_by, F.max_by)
    partition_stats = partitioned_df.groupBy(*keys, _PARTITION_ID_COLUMN).agg(
        (F.sum(weight) if weight else F.count("*")).alias("size"),
        *(
            last_by(source, sort_key).alias(target)
            for target, source in previous.items()
        ),
        *(
            first_by(source, sort_key).alias(target)
            for target, source in leading.items()
        ),
    )
    group_window = Window.partitionBy(*keys)
    cross_partition_window = group_window.orderBy(_PARTITION_ID_COLUMN)
    partition_offsets = partition_stats.select(
        *keys,
        _PARTITION_ID_COLUMN,
        (F.sum("size").over(cross_partition_window) - F.col("size")).alias(
            "rows_before"
        ),
        F.sum("size").over(group_window).alias("group_rows"),
        *(
            F.lag(target).over(cross_partition_window).alias(target)
            for target in previous
        ),
        *(
            F.first(target).over(cross_partition_window).alias(target)
            for target in leading
        ),
    )

    local_window = Window.partitionBy(*keys, _PARTITION_ID_COLUMN).orderBy(
        *sort_columns
    )
    if weight:
        local_rank = F.sum(weight).over(local_window) - F.col(weight) + 1
    else:
        local_rank = F.rank().over(local_window)
    return null_safe_join(
        partitioned_df, partition_offsets, [*keys, _PARTITION_ID_COLUMN]
    ).select(
        *df.columns,
        (F.col("rows_before") + local_rank).alias("rank"),
        "group_rows",
        *(
            F.when(local_rank == 1, F.col(target))
            .otherwise(F.lag(source).over(local_window))
            .alias(target)
            for target, source in previous.items()
        ),
        *leading,
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[str],
    value_column: ColumnOrName,
    output_column: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_column`` up to and including each row's sort position."""
    partitioned_df = _range_partition(df, *order_by)
    subtotals = partitioned_df.groupBy(_PARTITION_ID_COLUMN).agg(
        F.sum(value_column).alias("subtotal")
    )
    # An unpartitioned window is safe here: its input has only one row per range partition.
    offset = F.sum("subtotal").over(Window.orderBy(_PARTITION_ID_COLUMN)) - F.col(
        "subtotal"
    )
    partition_offsets = subtotals.select(_PARTITION_ID_COLUMN, offset.alias("carried"))
    local_window = Window.partitionBy(_PARTITION_ID_COLUMN).orderBy(*order_by)
    return partitioned_df.join(partition_offsets, _PARTITION_ID_COLUMN).select(
        *df.columns,
        (F.col("carried") + F.sum(value_column).over(local_window)).alias(
            output_column
        ),
    )


def consecutive_run_id(keys: Sequence[str], step_column: str) -> Column:
    """Return an ID for each run of consecutive values within a group (gaps and islands).

    ``step_column`` values must be distinct within the group. Each group is processed in a
    single task, so they should be hour or day indexes, which keeps the group size bounded.
    """
    return F.col(step_column) - F.row_number().over(
        Window.partitionBy(*keys).orderBy(step_column)
    )


def _range_partition(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give both consumers the same partitioning.
    return eager_checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            _PARTITION_ID_COLUMN, F.spark_partition_id()
        )
    )
