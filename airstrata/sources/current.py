"""Resolve the current version of each reading time for the gold layer and all reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.columns import STATION_HOUR_COLUMNS
from airstrata.layers import restatements
from airstrata.sources.periods import Periods
from airstrata.sources.warehouse import Warehouse


def current_hours(warehouse: Warehouse, periods: Periods | None = None) -> DataFrame:
    """Return station hours from each reading time's latest file or restatement, whichever is newer.

    ``restated_at`` is null for rows that come from a file.
    """
    hours_df = warehouse.station_hours.read(periods)
    restatements_table = warehouse.restatements
    if not restatements_table.periods(periods):
        return hours_df.select(
            *STATION_HOUR_COLUMNS,
            F.lit(None).cast("timestamp_ntz").alias("restated_at")
        )
    file_versions_df = warehouse.hour_versions.read(periods)
    return restatements.overlay_restatements(
        hours_df, restatements_table.read(periods), file_versions_df
    )
