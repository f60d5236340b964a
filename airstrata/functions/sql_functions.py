"""SQL UDFs that expose the scoring rules to analysts."""

from pyspark.sql import SparkSession

from airstrata.columns import AVERAGES
from airstrata.functions import scoring, text

_LEVELS = ", ".join(f"{average} DECIMAL(18,0)" for average in AVERAGES)

_DEFINITIONS = {
    f"prominent_index({_LEVELS}) RETURNS STRING": scoring.PROMINENT_POLLUTANT_SQL,
    f"three_sub_index_criteria({_LEVELS}) RETURNS BIGINT": scoring.SUB_INDEX_COUNT_SQL,
    f"air_quality_index({_LEVELS}) RETURNS BIGINT": scoring.AQI_SQL,
    "get_int(value STRING) RETURNS BIGINT": text.to_integer_sql("value", strict=True),
    "try_get_int(value STRING) RETURNS BIGINT": text.to_integer_sql("value"),
}


def register_functions(spark: SparkSession) -> None:
    """Register the session's temporary SQL functions. Spark inlines them into the query plan.

    ``prominent_index``, ``three_sub_index_criteria`` and ``air_quality_index`` take the
    levels of PM2.5, PM10, SO2, NO2, NH3, CO and O3, round fractions and treat null as 0.
    ``get_int`` parses a string and fails on malformed input; ``try_get_int`` returns null instead.
    """
    for signature, body in _DEFINITIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
