"""Live tables for the dashboard.

Late data is never dropped, so tables keyed by time would need unbounded streaming state.
They use a state table instead. Each micro-batch is reduced to distinct state rows and only
new ones are appended, which makes retries idempotent. Only the keys in the batch are then
re-aggregated and upserted. A state partition is compacted after ``APPENDS_BEFORE_COMPACTION``
appends, so small files and partial aggregates do not accumulate.
"""

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstrata.columns import (
    CITY_COLUMNS,
    PLACE_COLUMNS,
    RECENCY_COLUMNS,
    STATION_COLUMNS,
    TIME_COLUMN,
)
from airstrata.functions import clock, documents
from airstrata.layers import gold, silver, views
from airstrata.operators.grouping import sorted_aggregate, choose_num_partitions
from airstrata.operators.joins import broadcast_if_small, null_safe_join
from airstrata.plans.backlog import Backlog
from airstrata.sources import schemas
from airstrata.sources.periods import KeyBuckets, Periods
from airstrata.sources.quarantine import ValidatedTable
from airstrata.sources.rewrite import finish_rewrite, rewrite
from airstrata.sources.scratch import snapshot
from airstrata.sources.table import Table, upsert_rows
from airstrata.sources.warehouse import Warehouse
from airstrata.streaming.runner import start_foreach_batch

SEVERE_AQI = 300
SENSOR_BUCKETS = 16
APPENDS_BEFORE_COMPACTION = 8

# Input columns used by the jobs that consume pollutant records.
RECORD_COLUMNS = (TIME_COLUMN, *PLACE_COLUMNS, "pollutant_id", "pollutant_avg")

_SENSOR_KEY = (*STATION_COLUMNS, "pollutant_id")


def current_documents_table(warehouse: Warehouse) -> Table:
    return warehouse.table("live/current_documents", schemas.CURRENT_DOCUMENTS)


def start_current_documents(
    warehouse: Warehouse, raw: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Track the latest document and the document count for each reading time."""

    def build_state_rows(batch_df: DataFrame) -> DataFrame:
        record_count = documents.record_count("json_data").alias("records_found")
        return batch_df.select(TIME_COLUMN, *RECENCY_COLUMNS, record_count).distinct()

    def aggregate_state(state_df: DataFrame) -> DataFrame:
        return (
            state_df.groupBy(TIME_COLUMN)
            .agg(
                F.max(F.struct(*RECENCY_COLUMNS, "records_found")).alias("newest"),
                F.count("*").alias("documents_seen"),
            )
            .select(TIME_COLUMN, "newest.*", "documents_seen")
            .withColumnRenamed("id", "raw_id")
        )

    spec = _LiveTableSpec(
        current_documents_table(warehouse),
        [TIME_COLUMN],
        build_state_rows,
        aggregate_state,
    )
    return _start_upsert_stream(warehouse, "current_documents", raw, spec, interval)


def wide_table(warehouse: Warehouse) -> ValidatedTable:
    table = warehouse.table("live/aqi_wide", schemas.AQI_WIDE)
    return ValidatedTable(table, schemas.QUARANTINED_HOURS)


def start_station_hour_aqi(
    warehouse: Warehouse, records: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Pivot a stream of individual pollutant records into the wide table.

    A row is quarantined while a pollutant's lexicographically greatest value is malformed,
    and is restored if that changes.
    """

    def aggregate_state(state_df: DataFrame) -> DataFrame:
        return gold.wide_table(silver.to_station_hours(silver.merge_pivoted(state_df)))

    def compact_state(state_df: DataFrame) -> DataFrame:
        return silver.merge_pivoted(state_df).withColumn(
            "seen_at", F.current_timestamp()
        )

    # The "state" column is normalised in the output, so it can't be used as a join key.
    keys = [TIME_COLUMN, *(name for name in PLACE_COLUMNS if name != "state")]
    spec = _LiveTableSpec(
        wide_table(warehouse), keys, silver.transpose, aggregate_state, compact_state
    )
    return _start_upsert_stream(warehouse, "station_hour_aqi", records, spec, interval)


def city_pollutants_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "live/city_hour_pollutants", schemas.CITY_HOUR_POLLUTANTS, time="hour_start"
    )


def start_city_pollutants(
    warehouse: Warehouse, records: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Maintain the count, mean and max of deduplicated records per city, hour and pollutant."""

    def build_state_rows(batch_df: DataFrame) -> DataFrame:
        hour_start = clock.hour_start(clock.epoch_hours()).alias("hour_start")
        valid_df = views.filter_valid_records(batch_df).select(
            *RECORD_COLUMNS, clock.day().alias("day")
        )
        # Partition by station and day so that repeated names compress well in the shuffle.
        deduped_df = valid_df.repartition(
            choose_num_partitions(batch_df), *STATION_COLUMNS, "day"
        ).distinct()
        return deduped_df.select(*RECORD_COLUMNS, hour_start)

    def aggregate_state(state_df: DataFrame) -> DataFrame:
        value = F.col("pollutant_avg").cast("double")
        return state_df.groupBy(*CITY_COLUMNS, "hour_start", "pollutant_id").agg(
            F.count("*").alias("readings"),
            F.avg(value).alias("mean_value"),
            F.max(value).alias("max_value"),
        )

    keys = [*CITY_COLUMNS, "hour_start", "pollutant_id"]
    spec = _LiveTableSpec(
        city_pollutants_table(warehouse), keys, build_state_rows, aggregate_state
    )
    return _start_upsert_stream(warehouse, "city_pollutants", records, spec, interval)


def alerts_table(warehouse: Warehouse) -> Table:
    return warehouse.by_whole_days().table(
        "live/aqi_alerts", schemas.AQI_ALERTS, time="first_time"
    )


def start_alerts(
    warehouse: Warehouse, hours: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Maintain one alert per city and day on which any station reports a severe AQI.

    The first severe row raises the alert and later rows update it. ``raised_at`` is stable
    across updates and restarts to prevent duplicate notifications.
    """

    def build_state_rows(batch_df: DataFrame) -> DataFrame:
        severe_df = views.get_scored_hours(batch_df).filter(F.col("aqi") > SEVERE_AQI)
        by_station = severe_df.groupBy(
            *STATION_COLUMNS, TIME_COLUMN, clock.day().alias("reading_day")
        )
        return by_station.agg(F.max("aqi").alias("aqi"))

    def aggregate_state(state_df: DataFrame) -> DataFrame:
        return state_df.groupBy(*CITY_COLUMNS, "reading_day").agg(
            F.min(TIME_COLUMN).alias("first_time"),
            F.max(TIME_COLUMN).alias("last_time"),
            F.max("aqi").alias("peak_aqi"),
            # Wrap in a struct so that a null station name is counted too.
            F.count_distinct(F.struct("station")).alias("stations"),
            F.min("seen_at").alias("raised_at"),
        )

    spec = _LiveTableSpec(
        alerts_table(warehouse),
        [*CITY_COLUMNS, "reading_day"],
        build_state_rows,
        aggregate_state,
    )
    return _start_upsert_stream(
        warehouse.by_whole_days(), "aqi_alerts", hours, spec, interval
    )


def latest_readings_table(warehouse: Warehouse) -> Table:
    path = f"{warehouse.root}/live/latest_readings"
    buckets = KeyBuckets(_SENSOR_KEY, SENSOR_BUCKETS)
    return Table(warehouse.spark, path, schemas.LATEST_READINGS, buckets)


def start_latest_readings(
    warehouse: Warehouse, records: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Maintain the latest numeric value for each station and pollutant.

    State is bounded at one key per sensor, so this job uses Spark's state store.
    Each micro-batch upserts its sensors into the table, rewriting only the affected buckets.
    """
    table = latest_readings_table(warehouse)

    def upsert_batch(batch_df: DataFrame) -> None:
        finish_rewrite(table)
        with snapshot(batch_df) as updates_df:
            if buckets := table.grain.periods_of(updates_df):
                merged_df = upsert_rows(
                    table.read(buckets), updates_df, updates_df.select(*_SENSOR_KEY)
                )
                rewrite(table, merged_df, buckets)

    reading = F.struct(
        TIME_COLUMN, F.col("pollutant_avg").cast("double").alias("value")
    )
    latest_df = sorted_aggregate(
        views.filter_valid_records(records),
        _SENSOR_KEY,
        F.max(reading).alias("reading"),
    )
    update_stream = latest_df.select(*_SENSOR_KEY, "reading.*")
    return start_foreach_batch(
        warehouse, "latest_readings", update_stream, upsert_batch, interval, "update"
    )


class _LiveTableSpec(NamedTuple):
    """Definition of an incrementally maintained live table.

    ``condense`` reduces a micro-batch to distinct state rows that include the ``keys`` columns.
    ``summarise`` aggregates state rows into output rows. ``merge`` compacts state rows and
    must not change the aggregated result, either now or after more rows arrive.
    """

    table: Table | ValidatedTable
    keys: list[str]
    condense: Callable[[DataFrame], DataFrame]
    summarise: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame] = lambda df: df


def _start_upsert_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    spec: _LiveTableSpec,
    interval: timedelta | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame) -> None:
        with snapshot(spec.condense(batch_df)) as batch_state_df:
            if periods := warehouse.grain.periods_of(batch_state_df):
                _upsert(warehouse, name, spec, batch_state_df, periods)

    return start_foreach_batch(warehouse, name, stream, process_batch, interval)


def _upsert(
    warehouse: Warehouse,
    name: str,
    spec: _LiveTableSpec,
    batch_state_df: DataFrame,
    periods: Periods,
) -> None:
    incoming_df = batch_state_df.withColumn("seen_at", F.current_timestamp())
    state = warehouse.table(f"operations/state/{name}", incoming_df.schema)
    target = spec.table

    finish_rewrite(state)
    existing_periods = state.periods(periods) | target.periods(periods)
    if periods_to_compact := {
        p
        for p in existing_periods
        if state.count_writes(p) >= APPENDS_BEFORE_COMPACTION
    }:
        rewrite(state, spec.merge(state.read(periods_to_compact)), periods_to_compact)

    # Rows in new partitions can't duplicate or replace existing rows, so they skip the joins.
    in_existing_period = warehouse.grain.period().isin(sorted(existing_periods))
    keys_df = broadcast_if_small(
        batch_state_df.filter(in_existing_period).select(*spec.keys).distinct()
    )

    def read_matching_state() -> DataFrame:
        return null_safe_join(
            state.read(existing_periods), keys_df, spec.keys, "left_semi"
        )

    if existing_periods:
        late_df = incoming_df.filter(in_existing_period)
        unseen_df = null_safe_join(
            late_df, read_matching_state(), batch_state_df.columns, "left_anti"
        )
        incoming_df = incoming_df.filter(~in_existing_period).union(unseen_df)
    state.append(incoming_df)

    backlog = Backlog(warehouse, f"backlog_of_{name}")
    if backlog.distrust(name) or not target.periods(periods):
        target.replace(spec.summarise(state.read(periods)), periods)
    else:
        updates_df = spec.summarise(
            read_matching_state().union(state.read(set(periods) - existing_periods))
        )
        target.replace(
            upsert_rows(target.read(existing_periods), updates_df, keys_df), periods
        )
    backlog.clear(name)
