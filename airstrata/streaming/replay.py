"""Backfill a streaming job by replaying a table's rows in arrival order."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstrata.functions import clock
from airstrata.functions.base import sum_of
from airstrata.sources.paths import SharedPath
from airstrata.sources.scratch import temporary_folder

NUM_REPLAY_BATCHES = 3


def split_into_batches(
    df: DataFrame, arrival_col: str, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``df`` by arrival time into up to ``num_batches`` similar-sized batches, nulls last."""
    boundaries = _compute_batch_boundaries(df, arrival_col, num_batches)
    batch_index = _batch_index(arrival_col, boundaries)
    return [df.filter(batch_index == i) for i in range(len(boundaries) + 1)]


def replay(
    df: DataFrame, arrival_col: str, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Move each batch from ``split_into_batches`` into a source directory and run the query on it.

    The query stops once it has processed the available data, then resumes from its checkpoint
    for the next batch.
    """
    spark = df.sparkSession
    with temporary_folder(spark, "replay") as temp_dir:
        source_dir = f"{temp_dir}/inbox"
        SharedPath(spark, source_dir).make_folder()
        stream = spark.readStream.schema(df.schema).parquet(
            source_dir, recursiveFileLookup=True
        )
        # A single write partitioned by batch would force each task to sort all of its input.
        for i, batch_df in enumerate(split_into_batches(df, arrival_col)):
            staging_dir, observation = f"{temp_dir}/waiting/{i}", Observation()
            batch_df.observe(observation, F.count("*").alias("rows")).write.parquet(
                staging_dir
            )
            if observation.get["rows"]:
                SharedPath(spark, staging_dir).move_to(
                    SharedPath(spark, f"{source_dir}/{i}")
                )
                start_query(stream).awaitTermination()


def _compute_batch_boundaries(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[datetime]:
    quantiles = [i / num_batches for i in range(1, num_batches)]
    return sorted(
        set(df.agg(F.percentile_approx(arrival_col, quantiles, 100)).first()[0] or ())
    )


def _batch_index(arrival_col: str, boundaries: list[datetime]) -> Column:
    """Return each row's batch index: the number of boundaries before its arrival time."""
    after_boundary = (
        F.when(F.col(arrival_col) <= clock.timestamp_literal(ts), 0).otherwise(1)
        for ts in boundaries
    )
    return sum_of([F.lit(0), *after_boundary])
