"""Station network reports: relocations, outages, stuck sensors and coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.columns import (
    AVERAGES,
    CITY_COLUMNS,
    PLACE_COLUMNS,
    COORDINATE_COLUMNS,
    POLLUTANTS,
    STATE_COLUMNS,
    STATION_COLUMNS,
    TIME_COLUMN,
)
from airstrata.functions import clock, geo, keys
from airstrata.functions.base import stack_rows
from airstrata.layers.views import aggregate_hourly_averages, with_normalized_state
from airstrata.operators.components import find_connected_components
from airstrata.operators.grouping import (
    MergeableAggregate,
    sorted_aggregate,
    with_group_totals,
)
from airstrata.operators.ordering import (
    with_rank,
    consecutive_run_id,
    with_running_total,
)
from airstrata.sources.scratch import eager_checkpoint

# An HLL sketch with 2^14 registers has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_location_history(station_hours: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station positions, with versions numbered from 1.

    If a station reports several positions at one timestamp, the maximum is used. A mobile
    station can move at every reading, so versions are linked by ``with_rank``, not a window.
    """
    daily_stays = eager_checkpoint(_compute_daily_stays(station_hours))
    ranked_stays = with_rank(
        daily_stays,
        STATION_COLUMNS,
        ["valid_from"],
        previous={"last": "position"},
        weight="times",
    )
    position_changes = ranked_stays.filter("position IS DISTINCT FROM last").selectExpr(
        *STATION_COLUMNS,
        "position",
        "valid_from",
        "rank - 1 AS times_before",
        "group_rows AS all_times",
    )
    lead_columns = {"valid_to": "valid_from", "times_until": "times_before"}
    versions = with_rank(
        position_changes,
        STATION_COLUMNS,
        ["valid_from"],
        descending=True,
        previous=lead_columns,
    )
    return versions.selectExpr(
        *STATION_COLUMNS,
        "group_rows - rank + 1 AS version",
        "position.*",
        "valid_from",
        "valid_to",
        "coalesce(times_until, all_times) - times_before AS reading_times",
    )


def _compute_daily_stays(station_hours: DataFrame) -> DataFrame:
    """Collapse consecutive readings at one position by day; a fixed station gets one row per day."""
    positions = sorted_aggregate(
        station_hours.filter(geo.has_coordinates()),
        (*STATION_COLUMNS, TIME_COLUMN),
        F.max(F.struct(*COORDINATE_COLUMNS)).alias("position"),
    )
    day_window = Window.partitionBy("day", *STATION_COLUMNS).orderBy(TIME_COLUMN)
    return (
        positions.withColumn("day", clock.day())
        .withColumn(
            "moved", ~F.equal_null("position", F.lag("position").over(day_window))
        )
        .withColumn("stay", F.count_if("moved").over(day_window))
        .groupBy("day", *STATION_COLUMNS, "stay", "position")
        .agg(F.min(TIME_COLUMN).alias("valid_from"), F.count("*").alias("times"))
    )


def find_reporting_gaps(station_hours: DataFrame) -> DataFrame:
    """Find periods in which a station sent no rows. An all-zero row still counts as a report.

    ``own_missing_hours`` counts gap hours in which the feed was up, i.e. another station
    reported. Indexing the feed's hours reduces that count to the difference of two lookups.
    """
    reported_hours = station_hours.select(
        *STATION_COLUMNS, clock.epoch_hours().alias("hour")
    )
    previous_hour = F.lag("hour").over(
        Window.partitionBy(*STATION_COLUMNS).orderBy("hour")
    )
    gaps = (
        reported_hours.distinct()
        .select(
            *STATION_COLUMNS, previous_hour.alias("last"), F.col("hour").alias("next")
        )
        .filter("next - last > 1")
    )
    feed_hours = with_running_total(
        reported_hours.select("hour").distinct(), ["hour"], F.lit(1), "place"
    )
    return (
        gaps.join(feed_hours.toDF("last", "last_place"), "last")
        .join(feed_hours.toDF("next", "next_place"), "next")
        .select(
            *STATION_COLUMNS,
            clock.hour_start("last").alias("last_seen_hour"),
            clock.hour_start("next").alias("next_seen_hour"),
            F.expr("bigint(next - last - 1)").alias("missing_hours"),
            F.expr("next_place - last_place - 1").alias("own_missing_hours"),
        )
    )


def find_stuck_sensor_runs(station_hours: DataFrame, min_hours: int = 12) -> DataFrame:
    """Find runs of consecutive clock hours in which a sensor reports the same non-zero value.

    All seven pollutants share one sort per station. Only the few values equal to the previous
    hour's are kept as rows, so a run's length is its repeat count plus one.
    """
    station_window = Window.partitionBy(*STATION_COLUMNS).orderBy("hour")
    is_consecutive = F.lag("hour").over(station_window) == F.col("hour") - 1
    repeated_values = {
        name: F.when(
            is_consecutive & (F.lag(name).over(station_window) == F.col(name)),
            F.col(name),
        )
        for name in AVERAGES
    }
    stacked_values = stack_rows(
        ((F.lit(p.label), p.average) for p in POLLUTANTS), "pollutant", "value"
    )
    sensor_keys = (*STATION_COLUMNS, "pollutant")
    runs = (
        aggregate_hourly_averages(station_hours)
        .withColumns(repeated_values)
        .select(*STATION_COLUMNS, "hour", stacked_values)
        .filter("value != 0")
        .withColumn("run", consecutive_run_id(sensor_keys, "hour"))
        .groupBy(*sensor_keys, "run")
        .agg(
            clock.hour_start(F.min("hour") - 1).alias("first_hour"),
            clock.hour_start(F.max("hour")).alias("last_hour"),
            (F.count("*") + 1).alias("hours"),
            F.max("value").alias("value"),
        )
    )
    return runs.filter(F.col("hours") >= min_hours).drop("run")


def resolve_station_identities(station_hours: DataFrame) -> DataFrame:
    """Group places that refer to the same site across moves, renames and misspellings.

    Places match on equal coordinates, or on station name within a city, ignoring case and
    surrounding spaces. ``group_id`` is not stable across runs.
    """
    places = eager_checkpoint(
        station_hours.groupBy(*PLACE_COLUMNS)
        .agg(F.count("*").alias("place_rows"), F.min(TIME_COLUMN).alias("first_seen"))
        .withColumns(
            {
                "name": F.lower(F.trim("station")),
                "node": F.monotonically_increasing_id(),
            }
        )
    )
    coordinate_edges = _build_edges(
        places.filter(geo.has_coordinates()), *COORDINATE_COLUMNS
    )
    name_edges = _build_edges(places.filter("name IS NOT NULL"), *CITY_COLUMNS, "name")
    place_components = places.join(
        find_connected_components(coordinate_edges.union(name_edges)), "node", "left"
    )
    groups = with_group_totals(
        place_components.withColumn("group_id", F.coalesce("root", "node")),
        ["group_id"],
        spread_by="node",
        group_places=MergeableAggregate(F.sum, F.lit(1)),
        group_rows=MergeableAggregate(F.sum, "place_rows"),
        group_first_seen=MergeableAggregate(F.min, "first_seen"),
    )
    return groups.select(
        *PLACE_COLUMNS, "group_id", "group_places", "group_rows", "group_first_seen"
    )


def _build_edges(places: DataFrame, *match_keys: str) -> DataFrame:
    """Link each place to the minimum node with the same ``match_keys``, avoiding all-pairs edges."""
    nodes = places.select("node", *match_keys)
    with_hub = with_group_totals(
        nodes, match_keys, spread_by="node", hub=MergeableAggregate(F.min, "node")
    )
    return with_hub.selectExpr("node AS a", "hub AS b")


def estimate_coverage(readings: DataFrame) -> DataFrame:
    """Estimate distinct stations and station hours per state by day, by month and overall.

    Only daily HLL sketches are shuffled; they are merged for the monthly and overall counts.
    """
    station_hash = keys.null_safe_hash("city", "station")
    station_hour_hash = F.xxhash64(station_hash, clock.epoch_hours())
    daily = sorted_aggregate(
        with_normalized_state(readings).withColumn("day", clock.day()),
        (*STATE_COLUMNS, "day"),
        F.count("*").alias("readings"),
        F.hll_sketch_agg(station_hash, _HLL_LG_CONFIG_K).alias("stations"),
        F.hll_sketch_estimate(
            F.hll_sketch_agg(station_hour_hash, _HLL_LG_CONFIG_K)
        ).alias("station_hours"),
    )
    periods = (
        (F.lit("day"), "day"),
        (F.lit("month"), clock.month_start("day")),
        (F.lit("all"), F.lit(None).cast("date")),
    )
    return (
        daily.select("*", stack_rows(periods, "period_level", "period_start"))
        .groupBy(*STATE_COLUMNS, "period_level", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("stations"),
            # A station hour never spans two days, so the daily estimates are additive.
            F.sum("station_hours").alias("station_hours"),
        )
    )
