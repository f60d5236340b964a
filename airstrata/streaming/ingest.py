"""Streaming ingestion into the bronze, silver and gold layers."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airstrata.plans import load
from airstrata.plans.imports import import_raw
from airstrata.plans.refresh import GOLD_TABLES, SILVER_TABLES, refresh
from airstrata.plans.restate import apply_restatements
from airstrata.sources.stage import Stage
from airstrata.sources.warehouse import Warehouse
from airstrata.streaming.runner import start_foreach_batch


def ingest_stage(warehouse: Warehouse, stage: Stage) -> None:
    """Ingest the files staged since the last call, blocking until complete."""
    file_stream = stage.logged_stream(f"{warehouse.root}/operations/stage_arrivals")
    start_stage_ingest(warehouse, file_stream, name="logged_ingest").awaitTermination()


def start_stage_ingest(
    warehouse: Warehouse,
    file_stream: DataFrame,
    interval: timedelta | None = None,
    name: str = "stage_ingest",
) -> StreamingQuery:
    """Append each staged file to the raw table once, and record invalid files.

    ``name`` identifies the checkpoint, so it must be unique per source.
    """
    return start_foreach_batch(
        warehouse,
        name,
        file_stream,
        lambda batch_df: load.load_files(warehouse, batch_df),
        interval,
    )


def ingest_missed_files(warehouse: Warehouse, stage: Stage) -> load.LoadResult:
    """Run a batch load to process the uploads that Spark's file stream skips.

    These are empty files, hidden files, and files re-uploaded under an existing name.
    """
    return load.load_stage(warehouse, stage)


def start_silver_merge(
    warehouse: Warehouse, raw: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Merge a stream of raw rows into both silver tables.

    Rows are imported into the raw table, and silver is refreshed from the latest versions.
    A newer file replaces all rows for its reading time; an older file has no effect.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        import_raw(warehouse, batch_df)
        refresh(warehouse, SILVER_TABLES)

    return start_foreach_batch(warehouse, "silver_merge", raw, merge_batch, interval)


def start_gold_merge(
    warehouse: Warehouse,
    restated: DataFrame,
    interval: timedelta | None = None,
    targets: Sequence[str] = GOLD_TABLES,
) -> StreamingQuery:
    """Merge restatements into the gold tables. A version must not span micro-batches."""

    def merge_batch(batch_df: DataFrame) -> None:
        apply_restatements(warehouse, batch_df, targets)

    return start_foreach_batch(warehouse, "gold_merge", restated, merge_batch, interval)
