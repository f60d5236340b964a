"""Data quality checks for the flattened pollutant readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.audits.checks import sum_by_day, unpivot_checks
from airstrata.columns import CODES, PLACE_COLUMNS, STATION_COLUMNS, TIME_COLUMN
from airstrata.functions import clock, text
from airstrata.functions.base import any_of, alias_columns, stack_rows
from airstrata.layers.views import with_normalized_state
from airstrata.operators.joins import broadcast_if_small

# Natural key of a reading: a feed should send one record per key.
_READING_KEY = (TIME_COLUMN, *PLACE_COLUMNS, "pollutant_id")


def quality_report(readings: DataFrame) -> DataFrame:
    """Count the readings that fail each check, per reading day."""
    parsed = readings.withColumns(
        {
            "low": text.number("pollutant_min"),
            "average": text.number("pollutant_avg"),
            "high": text.number("pollutant_max"),
        }
    )
    low = F.col("low")
    average = F.col("average")
    high = F.col("high")
    is_missing = text.is_missing("pollutant_avg")
    counts = {
        "readings": F.count("*"),
        "unknown_pollutant": F.count_if(~text.is_known_code("pollutant_id")),
        "missing_average": F.count_if(is_missing),
        "bad_average": F.count_if(average.isNull() & ~is_missing),
        "negative_average": F.count_if(average < 0),
        "bad_range": F.count_if(
            low.isNotNull() & high.isNotNull() & ~average.between(low, high)
        ),
        "missing_location": F.count_if(any_of(map(F.isnull, PLACE_COLUMNS))),
        "repeated_reading": F.count("*") - 1,
    }
    per_reading = parsed.groupBy(*_READING_KEY).agg(*alias_columns(counts))
    return unpivot_checks(sum_by_day(per_reading, counts), "readings")


def find_value_conflicts(readings: DataFrame) -> DataFrame:
    """Find readings with conflicting values; ``misleading`` if silver doesn't pick the numeric max.

    Duplicates are rare, so a first pass finds candidates by shuffling only one hash per row.
    Candidates are then compared on the full key, so hash collisions don't affect the result.
    """
    hashed = readings.withColumn("key_hash", F.xxhash64(*_READING_KEY))
    duplicate_hashes = (
        hashed.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    candidates = hashed.join(
        broadcast_if_small(duplicate_hashes), "key_hash", "left_semi"
    )

    value_counts = candidates.groupBy(*_READING_KEY, "pollutant_avg").count()
    per_reading = value_counts.groupBy(*_READING_KEY).agg(
        F.sum("count").alias("readings"),
        F.count("pollutant_avg").alias("texts"),
        F.max("pollutant_avg").alias("text_choice"),
        F.max(text.number("pollutant_avg")).alias("number_choice"),
    )
    matches_numeric_max = F.equal_null(text.number("text_choice"), "number_choice")
    is_misleading = F.isnotnull("number_choice") & ~matches_numeric_max
    return per_reading.filter("texts > 1").withColumn("misleading", is_misleading)


def compute_completeness(readings: DataFrame) -> DataFrame:
    """Compute the fraction of reading times with a value, per station, day and pollutant.

    A station is expected at every time at which any station reported. Its pollutants at
    each time are aggregated into a bitmask, which also deduplicates them.
    """
    code = F.col("pollutant_id")
    code_bit = F.coalesce(
        *(F.when(code == known_code, 1 << bit) for bit, known_code in enumerate(CODES))
    )
    per_time = (
        with_normalized_state(readings)
        .withColumn("code_bit", code_bit)
        .groupBy(*STATION_COLUMNS, TIME_COLUMN)
        .agg(
            F.bit_or("code_bit").alias("reported"),
            F.bit_or(F.when(text.is_numeral("pollutant_avg"), F.col("code_bit"))).alias(
                "valued"
            ),
        )
    )

    def count_if_bit_set(mask_column: str, bit: int) -> Column:
        return F.count_if(F.getbit(mask_column, F.lit(bit)) == 1).alias(
            f"{mask_column}_{bit}"
        )

    reading_day = clock.day().alias("reading_day")
    bit_positions = range(len(CODES))
    per_day = per_time.groupBy(*STATION_COLUMNS, reading_day).agg(
        *(
            count_if_bit_set(mask, bit)
            for mask in ("reported", "valued")
            for bit in bit_positions
        )
    )
    expected = readings.groupBy(reading_day).agg(
        F.count_distinct(TIME_COLUMN).alias("expected_times")
    )
    pollutant_rows = (
        (F.lit(CODES[bit]), f"reported_{bit}", f"valued_{bit}") for bit in bit_positions
    )
    return (
        per_day.join(expected, "reading_day")
        .select(
            "*",
            stack_rows(
                pollutant_rows, "pollutant_id", "reported_times", "valued_times"
            ),
        )
        .selectExpr(
            *STATION_COLUMNS,
            "reading_day",
            "pollutant_id",
            "expected_times",
            "reported_times",
            "valued_times",
            "valued_times / expected_times AS completeness",
        )
    )
