"""Data quality queries for the raw, silver and gold tables."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.audits import raw, readings, resends, star
from airstrata.plans import writes
from airstrata.plans.standing import TARGET_LAG
from airstrata.sources.inputs import Inputs


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw documents that fail each check per reading day, and write the report.

    Checks: record count mismatch, superseded document, missing audit values, duplicate
    content, duplicate file name.
    """
    inputs = Inputs(spark, data_dir)
    report = raw.build_quality_report(inputs.table("raw_aqi"))
    return inputs.new_warehouse().publish("audits/raw_quality", report)


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that fail each check per reading day, and write the report.

    Checks: unknown pollutant; missing, malformed or negative average; average outside the
    reading's min/max range; missing location; duplicate reading.
    """
    inputs = Inputs(spark, data_dir)
    report = readings.quality_report(inputs.table("pollutant_readings"))
    return inputs.new_warehouse().publish("audits/reading_quality", report)


def star_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and check its key integrity per day.

    Reports orphaned facts (must be 0), facts with duplicate keys, and the row count after
    fan-out from a naive join to the location dimension.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    writes.write_star(warehouse, inputs.table("station_hours"))
    return star.build_integrity_report(
        warehouse.air_quality_fact.read(),
        warehouse.date_dim.read(),
        warehouse.location_dim.read(),
    )


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes in rows and mean AQI for each restated reading time.

    Shows whether figures published from the original version need a correction.
    """
    inputs = Inputs(spark, data_dir)
    return resends.restatement_impact(
        inputs.unrestated_hours(), inputs.table("restated_hours")
    )


def load_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily ingestion lag, from reading time to arrival in the raw table.

    Counts reading times that missed the freshness target before any refresh could begin.
    """
    return raw.load_lag_by_day(Inputs(spark, data_dir).table("raw_aqi"), TARGET_LAG)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts between bronze and silver for each reading time.

    Explains why records are missing from silver: they were superseded, were rejected or
    had an unknown pollutant.
    """
    return raw.reconcile_record_counts(Inputs(spark, data_dir).table("raw_aqi"))


def record_time_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with records that don't match the document's reading time.

    The reading time comes from the first record only, so it can be wrong for the others.
    """
    return raw.find_record_time_mismatches(Inputs(spark, data_dir).table("raw_aqi"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record fields and JSON types in each feed version.

    Detects renamed fields, which silver silently treats as missing.
    """
    return raw.detect_schema_drift(Inputs(spark, data_dir).table("raw_aqi"))


def latest_file_per_reading_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the documents for each reading time from latest to oldest.

    Each row identifies the document that superseded it, and whether its content matches
    the latest document.
    """
    return resends.rank_documents(Inputs(spark, data_dir).table("raw_aqi"))


def resend_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings added, removed or changed by each reading time's latest document.

    Compares against the previous document; reading times with only one produce no rows.
    """
    return resends.diff_revisions(Inputs(spark, data_dir).table("raw_aqi"))


def superseded_station_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations dropped from a reading time because only its latest file is kept.

    This happens with paginated or incomplete resends. Each row identifies the raw row to
    recover from.
    """
    return resends.find_dropped_stations(Inputs(spark, data_dir).table("raw_aqi"))


def duplicate_reading_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings with conflicting values.

    Silver keeps the lexicographic maximum, which may not be the numeric maximum: '9' > '57'.
    """
    return readings.find_value_conflicts(
        Inputs(spark, data_dir).table("pollutant_readings")
    )


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of expected values received per station, day and pollutant.

    Distinguishes sensors that send nothing from those that send records with no numeric value.
    """
    return readings.compute_completeness(
        Inputs(spark, data_dir).table("pollutant_readings")
    )


def location_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates shared by multiple locations.

    The location key is not unique for these, so a naive join to the dimension duplicates
    fact rows.
    """
    return star.find_key_conflicts(Inputs(spark, data_dir).table("station_hours"))
