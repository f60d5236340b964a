"""Start streaming queries that store their checkpoints in the warehouse."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airstrata.sources.warehouse import Warehouse


def start_foreach_batch(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` on each micro-batch. Interrupted batches are replayed on restart."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_handler(batch_df)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = writer.option(
        "checkpointLocation", f"{warehouse.root}/operations/streams/{name}"
    )
    if interval is None:
        return writer.trigger(availableNow=True).start()
    interval_ms = interval // timedelta(milliseconds=1)
    return writer.trigger(processingTime=f"{interval_ms} milliseconds").start()
