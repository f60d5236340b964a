"""Silver layer: the latest document for each reading time, flattened and then pivoted.

The first table, ``clean_aqi``, has one row per record, that is per station and
pollutant. The second, ``station_hours``, has one row per reading time and place with
a column for each of the seven averages. Both steps flag unparseable rows as ``is_bad``;
the writer decides whether to quarantine them or fail.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.columns import (
    AUDIT_COLUMNS,
    AVERAGE_TEXTS,
    AVERAGES,
    PLACE_COLUMNS,
    COORDINATE_COLUMNS,
    POLLUTANTS,
    READING_COLUMNS,
    RECENCY_COLUMNS,
    TIME_COLUMN,
)
from airstrata.functions import documents, text
from airstrata.functions.base import ColumnOrName, any_of
from airstrata.operators.grouping import sorted_aggregate, choose_num_partitions


def get_latest_documents(raw: DataFrame, count: int = 1) -> DataFrame:
    """Return the latest ``count`` raw rows per reading time, with a 1-based ``recency`` rank.

    Spark applies the limit in every task before the shuffle, so a stalled source that
    keeps resending the same reading time doesn't cause partition skew.
    """
    recency_window = Window.partitionBy(TIME_COLUMN).orderBy(
        *map(F.desc, RECENCY_COLUMNS)
    )
    return (
        raw.filter(F.isnotnull(TIME_COLUMN))
        .withColumn("recency", F.row_number().over(recency_window))
        .filter(F.col("recency") <= count)
    )


def get_current_versions(raw: DataFrame) -> DataFrame:
    """Return the ``raw_id`` and load time (``version_at``) of each reading time's latest document."""
    return get_latest_documents(raw).selectExpr(
        TIME_COLUMN, "id AS raw_id", "_stg_file_load_ts AS version_at"
    )


def explode_text_records(
    raw: DataFrame, fields: Sequence[str], *keep_cols: ColumnOrName
) -> DataFrame:
    """Explode to one row per record, with ``keep_cols``, ``record_index`` and raw string fields."""
    documents.allow_duplicate_json_keys(raw.sparkSession)
    records = F.posexplode(documents.parse_records_verbatim("json_data", fields))
    exploded = raw.select(*keep_cols, records.alias("position", "record"))
    return exploded.selectExpr(
        "* EXCEPT (position, record)", "bigint(position) AS record_index", "record.*"
    )


def flatten(
    latest_docs: DataFrame, fields: Sequence[str] = READING_COLUMNS
) -> DataFrame:
    """Extract each record's place and ``fields``, setting ``is_bad`` if a coordinate can't be parsed."""
    records = explode_text_records(
        latest_docs,
        (*PLACE_COLUMNS, *fields),
        TIME_COLUMN,
        *AUDIT_COLUMNS,
        F.col("id").alias("raw_id"),
    )
    text_cols = {axis: f"{axis}_text" for axis in COORDINATE_COLUMNS}
    is_bad = any_of(
        F.isnull(axis) & F.isnotnull(text_col) for axis, text_col in text_cols.items()
    )
    return (
        records.withColumnsRenamed(text_cols)
        .withColumns(
            {
                axis: text.parse_coordinate(text_col)
                for axis, text_col in text_cols.items()
            }
        )
        .withColumn("is_bad", is_bad)
    )


def transpose(readings: DataFrame, count: int | None = None) -> DataFrame:
    """Pivot to one row per reading time and place, keeping the seven averages as strings.

    A reading of an unknown pollutant adds no value, but its place still gets a row. Pass
    the row ``count`` of the readings, if known, to avoid an extra scan.
    """
    code = F.col("pollutant_id")
    average = F.col("pollutant_avg")
    raw_id = (
        F.col("raw_id") if "raw_id" in readings.columns else F.lit(None).cast("long")
    )
    pivoted = readings.repartition(
        choose_num_partitions(readings, count), TIME_COLUMN, *PLACE_COLUMNS
    ).select(
        TIME_COLUMN,
        *PLACE_COLUMNS,
        *(F.when(code == p.code, average).alias(p.average_text) for p in POLLUTANTS),
        raw_id.alias("raw_id"),
    )
    return merge_pivoted(pivoted)


def merge_pivoted(pivoted: DataFrame) -> DataFrame:
    """Merge pivoted rows by time and place. Row order and duplicates don't affect the result.

    Conflicting strings for an average resolve to the byte-wise maximum, where
    'NA' > '9' > '57'. ``audits.readings.find_value_conflicts`` reports where that is misleading.
    """
    max_exprs = (F.max(name).alias(name) for name in (*AVERAGE_TEXTS, "raw_id"))
    return sorted_aggregate(pivoted, (TIME_COLUMN, *PLACE_COLUMNS), *max_exprs)


def to_station_hours(pivoted: DataFrame) -> DataFrame:
    """Add the rounded averages, filling missing values with 0, and normalize the state name.

    A row is flagged ``is_bad`` if any of its averages is malformed.
    """
    averages = {p.average: text.to_integer(p.average_text) for p in POLLUTANTS}
    parsed = pivoted.withColumns(
        {"state": text.normalize_state_name("state"), **averages}
    )
    return parsed.withColumn("is_bad", any_of(map(F.isnull, AVERAGES)))
