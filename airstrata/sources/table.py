"""Time-partitioned Parquet tables with partition-level overwrites."""

import math
import re
import secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airstrata.columns import TIME_COLUMN
from airstrata.errors import reporting_bad_data
from airstrata.operators.joins import null_safe_join
from airstrata.sources.paths import SharedPath
from airstrata.sources.periods import Grain, KeyBuckets, Periods

# A load or refresh often touches few partitions. Split each across up to _WRITERS_PER_PERIOD
# tasks to get closer to the target write parallelism.
_WRITERS_PER_PERIOD = 8
_TARGET_TOTAL_WRITERS = 64
# Spark includes the write job's UUID in each file name.
_JOB_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema. Concurrent writers are not supported.

    Overwrites use Spark's dynamic partition overwrite, which stages the output until the
    job commits, so a failed job leaves the existing rows intact. For the same reason, a table
    without time partitioning uses the single partition of ``Grain.ALL``.

    With ``one_row_per_time``, partition size is bounded by the length of the period. Write cost
    then depends on file count rather than data volume, so partitions are distributed across
    all cores and each is written by a single task.
    """

    spark: SparkSession
    path: str
    schema: StructType
    grain: Grain | KeyBuckets = Grain.ALL
    time: str = TIME_COLUMN
    order_by: Sequence[str] = ()
    one_row_per_time: bool = False

    def periods(self, candidates: Periods | None = None) -> set[int]:
        """Return the periods with a partition directory, optionally limited to ``candidates``."""
        names = SharedPath(self.spark, self.path).children()
        partition_specs = [
            name.split("=", 1) for name in names if name.startswith("by_")
        ]
        if any(column != self.grain.value for column, _ in partition_specs):
            raise ValueError(f"{self.path} is not partitioned {self.grain.value}")
        existing = {int(period) for _, period in partition_specs}
        return existing if candidates is None else existing.intersection(candidates)

    def count_writes(self, period: int) -> int:
        """Count the distinct write jobs that produced a partition's files."""
        names = SharedPath(self.spark, self._folder(period)).children()
        return len({match[1] for match in map(_JOB_ID_PATTERN.match, names) if match})

    def read(self, periods: Periods | None = None) -> DataFrame:
        """Read the given partitions (default: all) without listing files in the others."""
        paths = map(self._folder, sorted(self.periods(periods)))
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(
        self, df: DataFrame, expected_periods: Periods | None = None
    ) -> set[int]:
        """Append ``df`` and return the periods written.

        With many ``expected_periods``, each gets fewer write tasks and therefore fewer files.
        """
        writers = (
            get_writers_per_period(expected_periods)
            if expected_periods
            else _WRITERS_PER_PERIOD
        )
        partitioned_df = self.arranged(df.select(*self.schema.names), writers=writers)
        return self._write(partitioned_df, "append")

    def replace(
        self, df: DataFrame, periods: Periods | None = None, *, clustered: bool = False
    ) -> None:
        """Overwrite the given partitions (default: the whole table) with ``df``.

        Set ``clustered`` to skip the shuffle when each task already holds only a few periods.
        """
        existing_periods = self.periods(periods)
        partitioned_df = self.arranged(
            df.select(*self.schema.names), clustered, get_writers_per_period(periods)
        )
        self.empty(existing_periods - self._write(partitioned_df, "overwrite"))

    def empty(self, periods: Periods) -> None:
        """Truncate the given partitions. A dynamic overwrite skips those with no new rows."""
        for period in periods:
            self.read([]).write.parquet(self._folder(period), mode="overwrite")

    def arranged(
        self, df: DataFrame, clustered: bool = False, writers: int = 1
    ) -> DataFrame:
        """Add the partition column and distribute the rows for writing.

        When rebalanced by period, each period is split across ``writers`` tasks, or more if large.
        """
        partition_col = self.grain.value
        df = df.withColumn(partition_col, self.grain.period(self.time))
        if self.one_row_per_time:
            parallelism = self.spark.sparkContext.defaultParallelism
            return df.repartition(parallelism, partition_col).sortWithinPartitions(
                partition_col, self.time
            )
        if self.order_by:
            return df.orderBy(partition_col, *self.order_by)
        if clustered:
            return df
        if self.grain is Grain.ALL:
            return df.hint("rebalance")
        # Unlike repartition, rebalance splits partitions that are too large for one task.
        salt = F.pmod(F.xxhash64(self.time), F.lit(writers))
        rebalanced_df = df.withColumn("writer", salt).hint(
            "rebalance", partition_col, "writer"
        )
        return rebalanced_df.drop("writer")

    def _write(self, partitioned_df: DataFrame, mode: str) -> set[int]:
        observation = Observation()
        observed_df = partitioned_df.observe(
            observation, F.collect_set(self.grain.value).alias("periods")
        )
        write_partitions(observed_df, self.path, mode, [self.grain.value])
        return set(observation.get["periods"])

    def _folder(self, period: int) -> str:
        return f"{self.path}/{self.grain.value}={period}"


def get_writers_per_period(periods: Periods | None) -> int:
    """Return the number of write tasks per period. A single task produces the largest files."""
    return (
        min(_WRITERS_PER_PERIOD, math.ceil(_TARGET_TOTAL_WRITERS / len(periods)))
        if periods
        else 1
    )


def upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Drop the rows of ``existing_df`` that match ``keys_df``, then add ``updates_df``."""
    unchanged_df = null_safe_join(existing_df, keys_df, keys_df.columns, "left_anti")
    return unchanged_df.unionByName(updates_df, allowMissingColumns=True)


def write_partitions(
    df: DataFrame, path: str, mode: str, partition_by: Sequence[str]
) -> None:
    """Append to or overwrite only the partitions present in ``df``."""
    options = {
        "partitionOverwriteMode": "dynamic",
        # A job commits all task output staged under its attempt ID. With the default ID,
        # it would also commit orphaned output from a killed application.
        "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30),
    }
    with reporting_bad_data():
        df.write.options(**options).parquet(path, mode=mode, partitionBy=partition_by)
