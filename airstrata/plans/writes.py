"""Writers that overwrite each derived table, either for the given periods or in full."""

from pyspark.sql import DataFrame

from airstrata.columns import CITY_COLUMNS
from airstrata.concurrency import run_together
from airstrata.layers import gold, silver
from airstrata.operators.joins import broadcast_if_small, null_safe_join
from airstrata.sources.periods import Periods
from airstrata.sources.table import upsert_rows
from airstrata.sources.warehouse import Warehouse


def write_clean_aqi(
    warehouse: Warehouse,
    raw_df: DataFrame,
    periods: Periods | None = None,
    *,
    strict: bool = False,
) -> None:
    """Flatten and write the latest documents, quarantining records with unparseable coordinates.

    If ``strict``, such a record raises ``BadDataError`` and the table is left unchanged.
    """
    records = silver.flatten(silver.get_latest_documents(raw_df))
    warehouse.screened_records.replace(records, periods, strict=strict)


def write_station_hours(
    warehouse: Warehouse,
    readings: DataFrame,
    periods: Periods | None = None,
    *,
    strict: bool = False,
) -> None:
    """Pivot readings into station hours, quarantining rows whose selected average is malformed.

    If ``strict``, such a row raises ``BadDataError`` and the table is left unchanged.
    """
    station_hours = silver.to_station_hours(silver.transpose(readings))
    warehouse.screened_hours.replace(station_hours, periods, strict=strict)


def write_wide(
    warehouse: Warehouse,
    station_hours: DataFrame,
    periods: Periods | None = None,
    *,
    clustered: bool = False,
) -> None:
    """Write the wide AQI table. Skips the shuffle if the input is ``clustered`` by period."""
    warehouse.aqi_wide.replace(
        gold.wide_table(station_hours), periods, clustered=clustered
    )


def write_facts(
    warehouse: Warehouse,
    station_hours: DataFrame,
    periods: Periods | None = None,
    *,
    clustered: bool = False,
) -> None:
    """Write the fact table. Skips the shuffle if the input is ``clustered`` by period."""
    warehouse.air_quality_fact.replace(
        gold.build_fact_table(station_hours), periods, clustered=clustered
    )


def write_dates(
    warehouse: Warehouse, station_hours: DataFrame, periods: Periods | None = None
) -> None:
    warehouse.date_dim.replace(gold.build_date_dimension(station_hours), periods)


def write_locations(warehouse: Warehouse, station_hours: DataFrame) -> None:
    warehouse.location_dim.replace(gold.build_location_dimension(station_hours))


def write_star(warehouse: Warehouse, station_hours: DataFrame) -> None:
    """Overwrite the fact table and both dimensions to maintain referential integrity."""
    run_together(
        warehouse.spark,
        lambda: write_facts(warehouse, station_hours),
        lambda: write_dates(warehouse, station_hours),
        lambda: write_locations(warehouse, station_hours),
    )


def write_city_hours(warehouse: Warehouse, periods: Periods | None = None) -> None:
    """Aggregate the stored star schema by city and hour, and count the facts with no city."""
    facts = warehouse.air_quality_fact.read(periods)
    city_hours = gold.city_hours(
        facts, warehouse.date_dim.read(periods), warehouse.location_dim.read()
    )
    run_together(
        warehouse.spark,
        lambda: warehouse.city_hour.replace(city_hours, periods),
        lambda: warehouse.unplaced_facts.replace(gold.unplaced_facts(facts), periods),
    )


def rewrite_cities(warehouse: Warehouse, cities: DataFrame, periods: Periods) -> None:
    """Recompute and upsert hourly aggregates for ``cities``. Other rows are copied unchanged."""
    cities = broadcast_if_small(cities.distinct())
    locations = null_safe_join(
        warehouse.location_dim.read(), cities, CITY_COLUMNS, "left_semi"
    )
    location_ids = broadcast_if_small(locations.select("location_id").distinct())
    facts = warehouse.air_quality_fact.read(periods).join(
        location_ids, "location_id", "left_semi"
    )
    updates = gold.city_hours(facts, warehouse.date_dim.read(periods), locations)
    warehouse.city_hour.replace(
        upsert_rows(warehouse.city_hour.read(periods), updates, cities), periods
    )
