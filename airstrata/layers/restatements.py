"""Restatements: new versions that fully replace the station hours of a reading time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.columns import STATION_HOUR_COLUMNS, TIME_COLUMN
from airstrata.operators.joins import broadcast_if_small


def get_latest_deliveries(restatement_log: DataFrame) -> DataFrame:
    """Return the rows from each version's latest delivery, by ``received_at``."""
    latest = restatement_log.groupBy(TIME_COLUMN, "restated_at").agg(
        F.max("received_at").alias("received_at")
    )
    return filter_to_versions(restatement_log, broadcast_if_small(latest)).drop(
        "received_at"
    )


def get_latest_versions(
    restatements: DataFrame, file_versions: DataFrame | None = None
) -> DataFrame:
    """Return the key columns of the latest version, one row per restated reading time.

    If a ``received_at`` column is present, only the latest delivery of a version is used,
    which deduplicates redeliveries. Reading times with a later ``version_at`` in
    ``file_versions`` are excluded.
    """
    order_cols = [
        name for name in ("restated_at", "received_at") if name in restatements.columns
    ]
    latest = restatements.groupBy(TIME_COLUMN).agg(
        F.max(F.struct(*order_cols)).alias("version")
    )
    latest = latest.select(TIME_COLUMN, "version.*")
    if file_versions is not None:
        joined = latest.join(
            file_versions.select(TIME_COLUMN, "version_at"), TIME_COLUMN, "left"
        )
        latest = joined.filter("version_at IS NULL OR version_at <= restated_at").drop(
            "version_at"
        )
    return broadcast_if_small(latest)


def filter_to_versions(restatements: DataFrame, versions: DataFrame) -> DataFrame:
    """Keep the restated rows that match ``versions``, as returned by ``get_latest_versions``."""
    return restatements.join(versions, versions.columns, "left_semi")


def overlay_restatements(
    hours: DataFrame, restatements: DataFrame, file_versions: DataFrame | None = None
) -> DataFrame:
    """Replace all station hours of each restated time, using ``get_latest_versions``."""
    versions = get_latest_versions(restatements, file_versions)
    unchanged = hours.join(versions, TIME_COLUMN, "left_anti").select(
        *STATION_HOUR_COLUMNS
    )
    replacements = filter_to_versions(restatements, versions).select(
        *STATION_HOUR_COLUMNS, "restated_at"
    )
    return unchanged.unionByName(replacements, allowMissingColumns=True)
