"""Keep gold tables in sync with restated reading times.

Restatements are logged, and the affected periods are recomputed from silver and that log.
Applying batches is therefore idempotent and order-independent, unaffected periods are not
read, and later refreshes preserve a restatement until a newer file supersedes it.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.plans.backlog import Backlog
from airstrata.plans.refresh import GOLD_TABLES, READERS_OF_HOURS, refresh
from airstrata.sources.warehouse import Warehouse


def apply_restatements(
    warehouse: Warehouse, restatements: DataFrame, targets: Iterable[str] = GOLD_TABLES
) -> None:
    """Apply complete versions; each replaces its reading time unless a newer file or version exists.

    Gold tables not in ``targets`` are updated on their next refresh.
    """
    Backlog(warehouse).add(READERS_OF_HOURS, warehouse.grain.periods_of(restatements))
    warehouse.restatements.append(
        restatements.withColumn("received_at", F.current_timestamp())
    )
    refresh(warehouse, targets)
