"""Recoverable partition overwrites for data that cannot be recomputed.

Spark overwrites a partition in two steps, so a failure between them leaves it empty. Derived
tables can simply be recomputed. For other tables, the new rows are first written to the shared
folder and recorded in the table's state file, so that the next writer can finish the overwrite.
"""

from pyspark.sql import DataFrame

from airstrata.sources.paths import SharedPath
from airstrata.sources.periods import Periods
from airstrata.sources.quarantine import ValidatedTable
from airstrata.sources.scratch import new_scratch_path
from airstrata.sources.state import StateFile
from airstrata.sources.table import Table


def rewrite(table: Table | ValidatedTable, df: DataFrame, periods: Periods) -> None:
    """Run a recoverable ``table.replace``. Call ``finish_rewrite`` before reading ``df`` from the table."""
    scratch_path = new_scratch_path(table.spark, "rewrite")
    state_file = _rewrite_state_file(table)
    df.write.parquet(scratch_path)
    state_file.content = {"folder": scratch_path, "periods": sorted(periods)}
    state_file.save()
    finish_rewrite(table)
    SharedPath(table.spark, scratch_path).discard()


def finish_rewrite(table: Table | ValidatedTable) -> None:
    """Complete the table's pending or interrupted ``rewrite``, if any."""
    state_file = _rewrite_state_file(table)
    if state_file.content:
        table.replace(
            table.spark.read.parquet(state_file.content["folder"]),
            state_file.content["periods"],
        )
        state_file.content = {}
        state_file.save()


def _rewrite_state_file(table: Table | ValidatedTable) -> StateFile:
    return StateFile(table.spark, f"{table.path}/_rewrite")
