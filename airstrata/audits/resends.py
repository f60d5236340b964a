"""Audits of the data replaced, changed or dropped by resent files and restatements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.columns import (
    RECENCY_COLUMNS,
    STATION_COLUMNS,
    STATION_HOUR_COLUMNS,
    TIME_COLUMN,
)
from airstrata.functions import scoring
from airstrata.layers import restatements, silver
from airstrata.operators.grouping import sorted_aggregate
from airstrata.operators.joins import broadcast_if_small
from airstrata.operators.ordering import with_rank


def rank_documents(raw: DataFrame) -> DataFrame:
    """Rank documents within each reading time, latest first, and identify what replaced each.

    A stalled source can heavily skew the table toward one reading time, so ranking uses
    range partitioning rather than a window partitioned by time.
    """
    # Replace the JSON with its digest to avoid shuffling whole documents.
    digests = raw.select(
        TIME_COLUMN, *RECENCY_COLUMNS, F.unhex(F.sha2("json_data", 256)).alias("digest")
    )
    ranked = with_rank(
        digests,
        [TIME_COLUMN],
        RECENCY_COLUMNS,
        descending=True,
        previous={"replaced_by": "id"},
        leading={"current_digest": "digest"},
    )
    return ranked.selectExpr(
        "id",
        TIME_COLUMN,
        "_stg_file_name",
        "rank AS latest_file_rank",
        "group_rows AS documents",
        "replaced_by",
        "digest = current_digest AS same_as_current",
    )


def diff_revisions(raw: DataFrame) -> DataFrame:
    """Return the readings that differ between each current document and the one it replaced."""
    reading_key = (*STATION_COLUMNS, "pollutant_id")
    pairs = silver.get_latest_documents(raw, count=2)
    resent = pairs.withColumn(
        "kept", F.count("*").over(Window.partitionBy(TIME_COLUMN))
    ).filter("kept = 2")
    records = silver.explode_text_records(
        resent, (*reading_key, "pollutant_avg"), TIME_COLUMN, "recency"
    )

    is_new = F.col("recency") == 1
    value = F.col("pollutant_avg")
    change_type = F.when(F.bool_and(is_new), "added").when(
        F.bool_and(~is_new), "removed"
    )
    compared = sorted_aggregate(
        records,
        (TIME_COLUMN, *reading_key),
        change_type.otherwise("changed").alias("change_type"),
        F.max(F.when(~is_new, value)).alias("old_value"),
        F.max(F.when(is_new, value)).alias("new_value"),
    )
    return compared.filter(
        "change_type != 'changed' OR old_value IS DISTINCT FROM new_value"
    )


def find_dropped_stations(raw: DataFrame) -> DataFrame:
    """Find stations only in a reading time's superseded documents, and the id to recover each from."""
    latest_id = F.max(F.struct(*RECENCY_COLUMNS))["id"]
    per_time = raw.groupBy(TIME_COLUMN).agg(
        F.count("*").alias("loads"), latest_id.alias("winner_id")
    )
    resent = raw.join(
        broadcast_if_small(per_time.filter("loads > 1").drop("loads")), TIME_COLUMN
    )
    stations = (
        silver.explode_text_records(
            resent, STATION_COLUMNS, TIME_COLUMN, "winner_id", *RECENCY_COLUMNS
        )
        .drop("record_index")
        .distinct()
        .groupBy(TIME_COLUMN, *STATION_COLUMNS, "winner_id")
        .agg(F.count("*").alias("documents"), latest_id.alias("recover_from_id"))
    )
    return stations.filter("recover_from_id != winner_id")


def restatement_impact(hours: DataFrame, restated: DataFrame) -> DataFrame:
    """Compare row counts and mean AQI before and after each reading time's latest restatement.

    A row that occurs m times before and n times after counts as unchanged min(m, n) times.
    """
    latest = restatements.get_latest_versions(restated)
    before = hours.join(latest, TIME_COLUMN, "left_semi").selectExpr(
        *STATION_HOUR_COLUMNS, "false AS is_new"
    )
    after = restatements.filter_to_versions(restated, latest).selectExpr(
        *STATION_HOUR_COLUMNS, "true AS is_new"
    )
    row_counts = (
        before.union(after)
        .groupBy(*STATION_HOUR_COLUMNS)
        .agg(
            F.count_if(~F.col("is_new")).alias("before"),
            F.count_if("is_new").alias("after"),
        )
        .withColumn("aqi", scoring.aqi())
    )

    def weighted_mean_aqi(count_column: str) -> Column:
        weight = F.when(F.col("aqi") > 0, F.col(count_column))
        return F.try_divide(F.sum(weight * F.col("aqi")), F.sum(weight))

    changes = row_counts.groupBy(TIME_COLUMN).agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        F.sum(F.least("before", "after")).alias("rows_unchanged"),
        weighted_mean_aqi("before").alias("mean_aqi_before"),
        weighted_mean_aqi("after").alias("mean_aqi_after"),
    )
    version_counts = restated.groupBy(TIME_COLUMN).agg(
        F.count_distinct("restated_at").alias("versions")
    )
    return version_counts.join(changes, TIME_COLUMN)
