"""Raw table maintenance: archive superseded documents and compact the remaining files."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.columns import TIME_COLUMN
from airstrata.layers import silver
from airstrata.operators.joins import broadcast_if_small
from airstrata.plans.ledger import RawLedger
from airstrata.sources.rewrite import finish_rewrite, rewrite
from airstrata.sources.table import Table
from airstrata.sources.warehouse import Warehouse

RETENTION = timedelta(hours=24)


def archive_superseded(
    warehouse: Warehouse, retention: timedelta = RETENTION
) -> set[int]:
    """Archive superseded rows loaded more than ``retention`` before the latest load.

    Current documents are kept regardless of age, so silver is unaffected. Periods with expired
    rows or with files from multiple loads are rewritten and returned. Rows are archived before
    they are deleted from the raw table, and reruns do not create duplicates.
    """
    raw = warehouse.raw_aqi
    archive = warehouse.raw_archive
    finish_rewrite(raw)
    if not raw.periods():
        return set()
    # Opening the ledger records the IDs in use before some are deleted from the raw table.
    RawLedger(warehouse)

    expired_rows = broadcast_if_small(_find_expired_rows(raw.read(), retention))
    if affected_periods := raw.grain.periods_of(expired_rows):
        rows_to_archive = raw.read(affected_periods).join(
            expired_rows, "id", "left_semi"
        )
        archive.append(
            rows_to_archive.join(archive.read(affected_periods), "id", "left_anti")
        )
    if periods := affected_periods | _find_fragmented_periods(raw):
        rewrite(raw, raw.read(periods).join(expired_rows, "id", "left_anti"), periods)
    return periods


def _find_expired_rows(raw_df: DataFrame, retention: timedelta) -> DataFrame:
    cutoff = raw_df.agg(F.max("_copy_data_ts") - F.lit(retention)).scalar()
    rows_before_cutoff = raw_df.filter(F.col("_copy_data_ts") < cutoff).select(
        "id", TIME_COLUMN
    )
    return rows_before_cutoff.join(
        silver.get_latest_documents(raw_df).select("id"), "id", "left_anti"
    )


def _find_fragmented_periods(table: Table) -> set[int]:
    """Return periods with files from multiple writes, using the write ID in Spark's file names."""
    write_id = F.regexp_extract("_metadata.file_name", r"^part-\d+-(.{36})", 1).alias(
        "write"
    )
    writes = (
        table.read().select(table.grain.period().alias("period"), write_id).distinct()
    )
    return {
        row.period
        for row in writes.groupBy("period").count().filter("count > 1").collect()
    }
