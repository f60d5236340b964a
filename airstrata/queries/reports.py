"""Queries for the dashboard reports."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.plans.standing import TARGET_LAG
from airstrata.reports import cities, maps, network, pollutants, reshaping, stations
from airstrata.sources.inputs import Inputs


def geography_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate AQI at every geographic level by year, quarter and month, for drill-down."""
    return cities.rollup(_load_station_hours(spark, data_dir))


def city_rolling_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's hourly AQI with its rolling 24-hour mean and peak, for trend charts."""
    return cities.rolling_24h_aqi(_load_station_hours(spark, data_dir))


def most_polluted_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most polluted cities per month, with their rank in the previous month."""
    return cities.rank_most_polluted(_load_station_hours(spark, data_dir))


def aqi_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of station hours across AQI bands per city and month.

    Band 0 holds rows without an AQI, so low coverage is not mistaken for clean air.
    """
    return cities.band_shares(_load_station_hours(spark, data_dir))


def prominent_pollutant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which pollutants drive the AQI per state and quarter, to help prioritise action."""
    return cities.prominent_pollutant_shares(_load_station_hours(spark, data_dir))


def city_hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's hours of the day by mean AQI, separately for weekdays and weekends."""
    return cities.hour_of_day_profile(_load_station_hours(spark, data_dir))


def city_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's monthly AQI year over year, to control for seasonality."""
    return cities.year_over_year(_load_station_hours(spark, data_dir))


def city_aqi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's linear air quality trend, in AQI points per year."""
    return cities.aqi_trend(_load_station_hours(spark, data_dir))


def city_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days with a mean AQI above 100 per city and year, for comparison with standards."""
    return cities.exceedance_days(_load_station_hours(spark, data_dir))


def station_exposure_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station hour from the 24-hour and 8-hour means used in health guidance."""
    return stations.exposure_aqi(_load_station_hours(spark, data_dir))


def station_current_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest AQI for the live dashboard.

    A station is stale if it is behind the network's latest reading by more than the
    target lag.
    """
    return stations.current_aqi(
        _load_station_hours(spark, data_dir), stale_after=TARGET_LAG
    )


def station_aqi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact yearly AQI percentiles per station, to show peaks that the mean hides."""
    return stations.yearly_percentiles(_load_station_hours(spark, data_dir))


def sub_index_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's rows by number of sub-indices, to explain missing AQI values."""
    return stations.sub_index_summary(_load_station_hours(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's runs of three or more consecutive hours with an AQI above 200."""
    return stations.find_pollution_episodes(_load_station_hours(spark, data_dir))


def station_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings above twice or below half the city median as possible local sources or faults."""
    return stations.find_peer_outliers(_load_station_hours(spark, data_dir))


def station_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's location history, since relocating changes its location key."""
    return network.build_location_history(_load_station_hours(spark, data_dir))


def station_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's reporting gaps, distinguishing station outages from feed outages."""
    return network.find_reporting_gaps(_load_station_hours(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that report the same value for twelve hours or more and are probably stuck."""
    return network.find_stuck_sensor_runs(_load_station_hours(spark, data_dir))


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve station identities across moves, renames and misspellings, to track site history."""
    return network.resolve_station_identities(_load_station_hours(spark, data_dir))


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations and station hours per state by day, by month and overall."""
    return network.estimate_coverage(_load_readings(spark, data_dir))


def aqi_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily AQI into 0.1-degree grid cells for the dashboard map."""
    return maps.aggregate_to_grid(_load_station_hours(spark, data_dir))


def pollution_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with a daily mean AQI above 150 into hotspot regions."""
    return maps.find_hotspot_regions(_load_station_hours(spark, data_dir))


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each point's three nearest neighbours within 50 km, as fallbacks for missing data."""
    return maps.nearest_stations(_load_station_hours(spark, data_dir))


def silent_point_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each point's missing hourly AQI from its neighbours, to fill gaps in the map."""
    return maps.estimate_from_neighbours(_load_station_hours(spark, data_dir))


def pollutant_numeric_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each pollutant's minimum, average and maximum into unrounded numeric columns.

    Unlike in the station hours table, missing values stay null so that means exclude them.
    """
    return reshaping.pivot_numeric_values(_load_readings(spark, data_dir))


def reading_text_to_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each reading's three string values to integers and count the failed casts.

    Missing values become 0 and malformed values become null, so the two stay distinguishable.
    """
    return reshaping.cast_values_to_integer(_load_readings(spark, data_dir))


def sql_callable_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score readings in Spark SQL, using the functions registered for analysts."""
    return reshaping.score_with_sql(_load_readings(spark, data_dir))


def missing_value_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate each sensor's missing values across gaps of up to six hours.

    Longer gaps default to 0. ``source`` marks each value as measured, interpolated or default.
    """
    return reshaping.interpolate(_load_readings(spark, data_dir))


def approx_city_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's pollutant percentiles over the full history in a single pass."""
    return pollutants.estimate_percentiles(_load_readings(spark, data_dir))


def station_hours_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot station hours to one row per measured pollutant, for per-pollutant charts."""
    return reshaping.unpivot(_load_station_hours(spark, data_dir))


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much zero-filling missing values lowers each city's monthly means."""
    return pollutants.zero_fill_bias(_load_station_hours(spark, data_dir))


def pollutant_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise pollutant correlations per city, which can indicate shared sources."""
    return pollutants.correlations(_load_station_hours(spark, data_dir))


def _load_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("station_hours")


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("pollutant_readings")
