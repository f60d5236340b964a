"""Data quality checks for the raw table and its documents."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.audits.checks import sum_by_day, unpivot_checks
from airstrata.columns import (
    AUDIT_COLUMNS,
    PLACE_COLUMNS,
    COORDINATE_COLUMNS,
    RECENCY_COLUMNS,
    TIME_COLUMN,
)
from airstrata.functions import clock, documents, text
from airstrata.functions.base import any_of, alias_columns, stack_rows
from airstrata.layers import silver
from airstrata.operators.quantiles import exact_percentiles


def build_quality_report(raw: DataFrame) -> DataFrame:
    """Count the documents that fail each check, per reading day.

    A document fails if its declared total differs from its record count, if it is superseded,
    if an audit column is null, or if an earlier row has the same checksum or file name.
    """
    counts = {
        "documents": F.count("*"),
        "total_mismatch": F.count_if(
            F.col("record_count") != documents.record_count("json_data")
        ),
        "superseded": F.count("*") - 1,
        "missing_audit": F.count_if(any_of(map(F.isnull, AUDIT_COLUMNS))),
    }
    daily = sum_by_day(raw.groupBy(TIME_COLUMN).agg(*alias_columns(counts)), counts)
    with_duplicate_counts = (
        daily.join(
            _count_daily_duplicates(raw, "_stg_file_md5", "repeated_content"),
            "reading_day",
            "left",
        )
        .join(
            _count_daily_duplicates(raw, "_stg_file_name", "repeated_name"),
            "reading_day",
            "left",
        )
        .fillna(0)
    )
    return unpivot_checks(with_duplicate_counts, "documents")


def _count_daily_duplicates(
    raw: DataFrame, column: str, output_column: str
) -> DataFrame:
    """Count the rows per day that duplicate the ``column`` value of a row with a smaller id.

    Subtracting first occurrences from the row count avoids ranking the duplicates.
    """
    non_null = raw.filter(F.isnotnull(column)).withColumn("reading_day", clock.day())
    first_seen = non_null.groupBy(column).agg(
        F.min_by("reading_day", "id").alias("reading_day")
    )
    first_seen_counts = first_seen.groupBy("reading_day").agg(F.count("*").alias("new"))
    daily = (
        non_null.groupBy("reading_day")
        .count()
        .join(first_seen_counts, "reading_day", "left")
    )
    return daily.select(
        "reading_day", F.expr("count - coalesce(new, 0)").alias(output_column)
    )


def load_lag_by_day(raw: DataFrame, target_lag: timedelta) -> DataFrame:
    """Summarize, per day, the lag from each reading time to its first load into the raw table.

    The lag is null if none of a reading time's rows has a copy timestamp.
    """
    lags = raw.groupBy(TIME_COLUMN).agg(
        clock.day().alias("reading_day"),
        clock.seconds_between(TIME_COLUMN, F.min("_copy_data_ts")).alias("lag"),
        F.count("*").alias("loads"),
    )
    daily = lags.groupBy("reading_day").agg(
        F.count("*").alias("reading_times"),
        F.count_if(F.isnull("lag")).alias("without_lag"),
        F.count_if(F.col("lag") > target_lag.total_seconds()).alias("over_target"),
        F.count_if(F.col("loads") > 1).alias("resent_times"),
    )
    percentiles = {"median_lag_seconds": 50, "max_lag_seconds": 100}
    lag_stats = exact_percentiles(
        lags.filter("lag IS NOT NULL"), ["reading_day"], "lag", percentiles
    )
    return daily.join(lag_stats.drop("counted"), "reading_day", "left")


def find_record_time_mismatches(raw: DataFrame) -> DataFrame:
    """Find documents where a record's update time is unparseable or differs from the reading time.

    Silver assigns every record its document's reading time, so these records end up in the
    wrong hour.
    """
    records = raw.select(
        "id", TIME_COLUMN, F.inline(documents.records("json_data", ["last_update"]))
    )
    updates = records.withColumn("updated", clock.parse_feed_time("last_update"))
    per_document = updates.groupBy("id", TIME_COLUMN).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("updated") < F.col(TIME_COLUMN)).alias("earlier"),
        F.count_if(F.col("updated") > F.col(TIME_COLUMN)).alias("later"),
        F.count_if(F.isnull("updated")).alias("unreadable"),
        F.min("updated").alias("oldest_update"),
    )
    return per_document.filter("earlier + later + unreadable > 0")


def detect_schema_drift(raw: DataFrame) -> DataFrame:
    """Report the record fields and JSON types observed in each feed version."""
    documents.allow_duplicate_json_keys(raw.sparkSession)
    document_columns = ("id", TIME_COLUMN, "json_version")
    record_maps = F.try_variant_get(
        F.try_parse_json("json_data"), "$.records", "ARRAY<MAP<STRING, VARIANT>>"
    )
    per_document = (
        raw.select(*document_columns, F.explode(record_maps).alias("record"))
        .select(*document_columns, F.explode("record").alias("field_name", "value"))
        .groupBy(
            *document_columns,
            "field_name",
            documents.json_type("value").alias("json_type"),
        )
        .count()
    )
    return per_document.groupBy("json_version", "field_name", "json_type").agg(
        F.sum("count").alias("records"),
        F.count("*").alias("documents"),
        F.min(TIME_COLUMN).alias("first_seen"),
        F.max(TIME_COLUMN).alias("last_seen"),
    )


def find_invalid_fields(raw: DataFrame) -> DataFrame:
    """Find the fields in current documents that could fail a strict refresh.

    ``record_index`` is the record's position in its document, and ``record`` is the full
    record as a JSON string, so that the data provider can locate and correct it.
    """
    documents.allow_duplicate_json_keys(raw.sparkSession)
    invalid_conditions = {
        **{axis: text.is_invalid_coordinate(axis) for axis in COORDINATE_COLUMNS},
        "pollutant_avg": text.is_malformed_number("pollutant_avg"),
    }
    document_columns = ("raw_id", TIME_COLUMN, "_stg_file_name")
    current = silver.get_latest_documents(raw).withColumnRenamed("id", "raw_id")
    full_records = F.try_variant_get(
        F.try_parse_json("json_data"), "$.records", "ARRAY<VARIANT>"
    )
    # Zip the parsed fields with the full records before exploding, so no row carries the whole array.
    fields = documents.parse_records_verbatim("json_data", list(invalid_conditions))
    pairs = F.arrays_zip(
        fields.alias("fields"), F.coalesce(full_records, F.array()).alias("whole")
    )
    records = current.select(
        *document_columns, F.posexplode(pairs).alias("position", "pair")
    ).selectExpr(
        *document_columns,
        "bigint(position) AS record_index",
        "pair.fields.*",
        "pair.whole",
    )
    field_checks = (
        (F.lit(name), name, is_invalid)
        for name, is_invalid in invalid_conditions.items()
    )
    return (
        records.filter(any_of(invalid_conditions.values()))
        .withColumn("record", F.to_json("whole"))
        .select(
            *document_columns,
            "record_index",
            stack_rows(field_checks, "field_name", "field_text", "is_bad"),
            "record",
        )
        .filter("is_bad")
        .drop("is_bad")
    )


def reconcile_record_counts(raw: DataFrame) -> DataFrame:
    """Reconcile record counts between the raw and silver tables, per reading time.

    Records are superseded with their document, rejected for invalid coordinates, unmapped
    due to an unknown pollutant code, or pivoted into ``station_rows``.
    """
    with_counts = raw.withColumn("records", documents.record_count("json_data"))
    bronze_counts = with_counts.groupBy(TIME_COLUMN).agg(
        F.count("*").alias("documents"),
        F.sum("records").alias("all_records"),
        F.max(F.struct(*RECENCY_COLUMNS, "record_count", "records")).alias("winner"),
    )
    records = silver.flatten(silver.get_latest_documents(raw), fields=["pollutant_id"])
    is_invalid = F.col("is_bad")
    per_place = records.groupBy(TIME_COLUMN, *PLACE_COLUMNS).agg(
        F.count_if(is_invalid).alias("rejected"),
        F.count_if(~is_invalid & ~text.is_known_code("pollutant_id")).alias("unmapped"),
        F.bool_or(~is_invalid).alias("has_row"),
    )
    silver_counts = per_place.groupBy(TIME_COLUMN).agg(
        F.sum("rejected").alias("rejected_records"),
        F.sum("unmapped").alias("unmapped_records"),
        F.count_if("has_row").alias("station_rows"),
    )
    return bronze_counts.join(silver_counts, TIME_COLUMN, "left").selectExpr(
        TIME_COLUMN,
        "documents",
        "all_records - winner.records AS superseded_records",
        "winner.record_count AS declared_records",
        "winner.records AS found_records",
        "coalesce(rejected_records, 0) AS rejected_records",
        "coalesce(unmapped_records, 0) AS unmapped_records",
        "coalesce(station_rows, 0) AS station_rows",
    )
