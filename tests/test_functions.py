from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F

from airstrata.columns import AVERAGES
from airstrata.functions import clock, documents, keys, scoring, text
from airstrata.functions.sql_functions import register_functions
from tests import brute_force
from tests.support import values


def evaluate(spark, expression: Column, inputs: list, sql_type: str = "string") -> list:
    """Evaluate the expression with the inputs as column ``x`` and return results in input order."""
    df = spark.createDataFrame(list(enumerate(inputs)), f"position int, x {sql_type}")
    return [result for _, result in values(df, "position", expression)]


@pytest.mark.parametrize(
    ("levels", "expected"),
    [
        ("41, 57, 5, 21, 4, 39, 11", ("PM10", 3, 57)),
        ("0, 0, 0, 0, 0, 0, 0", ("PM25", 0, 0)),
        ("NULL, NULL, NULL, NULL, NULL, NULL, NULL", ("PM25", 0, 0)),
        ("50, 50, 50, 0, 0, 0, 0", ("PM25", 2, 0)),
        ("0, 0, 30, 30, 0, 0, 0", ("SO2", 2, 0)),
        ("NULL, 10, 30, 30, NULL, 0, 0", ("SO2", 3, 30)),
        ("10, 0, 0, 0, 0, 0, 99", ("O3", 2, 0)),
        ("-5, -5, -1, -1, 0, 0, 0", ("NH3", 2, 0)),
        ("0.4, 2.5, -1, 0.5, 0, 0, 0", ("PM10", 3, 3)),
    ],
)
def test_scoring_functions_in_spark_sql(spark, levels, expected):
    register_functions(spark)
    function_names = (
        "prominent_index",
        "three_sub_index_criteria",
        "air_quality_index",
    )
    calls = ", ".join(f"{name}({levels})" for name in function_names)
    assert tuple(spark.sql(f"SELECT {calls}").first()) == expected


def test_scores_match_brute_force_for_all_sign_combinations(spark):
    combinations = list(product((-1, 0, 2), repeat=7))
    df = spark.createDataFrame(combinations, list(AVERAGES))
    expected = [(*levels, *brute_force.score(list(levels))) for levels in combinations]
    assert values(df, "*", *scoring.score_columns()) == expected


def test_text_to_integer(spark):
    cases = {
        **{None: 0, "NA": 0, "57": 57, "007": 7, "2.5": 3, "-2.5": -3, "-0.4": 0},
        **{"2.4" + "9" * 50: 2, "999999999.5": 10**9},
        **dict.fromkeys(
            ("", "na", "12,5", "1e2", " 5", "5\n", "+5", "5.", "1234567890")
        ),
    }
    assert evaluate(spark, text.to_integer("x"), list(cases)) == list(cases.values())


def test_get_int_raises_and_try_get_int_returns_null_on_invalid_input(spark):
    register_functions(spark)
    assert tuple(spark.sql("SELECT get_int('NA'), try_get_int('n/a')").first()) == (
        0,
        None,
    )
    with pytest.raises(PySparkException, match='not a number: "n/a"'):
        spark.sql("SELECT get_int('n/a')").collect()


def test_rounded_mean_rounds_halves_away_from_zero(spark):
    totals = [5, -5, 3, -3, 0, 2**53 + 1]
    expected = [3, -3, 2, -2, 0, 2**52 + 1]
    assert (
        evaluate(spark, scoring.rounded_mean("x", F.lit(2)), totals, "long") == expected
    )


def test_parse_feed_time_requires_valid_zero_padded_timestamp(spark):
    cases = {
        "29-02-2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "01-12-1969 00:00:00": datetime(1969, 12, 1),
        **dict.fromkeys(
            ("29-02-2023 00:00:00", "1-02-2024 00:00:00", "01-02-2024 24:00:00")
        ),
        **dict.fromkeys(
            ("01-02-2024 00:00:60", "01-02-2024 00:00:00\n", "01-02-0000 00:00:00")
        ),
        **dict.fromkeys(("2024-02-01 00:00:00", "NA", None)),
    }
    assert evaluate(spark, clock.parse_feed_time("x"), list(cases)) == list(
        cases.values()
    )


def test_timestamp_functions_ignore_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Europe/Berlin"})
    dst_gap_time = clock.parse_feed_time(F.lit("31-03-2024 02:30:00"))
    midnight = clock.timestamp_literal(datetime(2024, 3, 31))
    result_df = spark.range(1).select(
        clock.hour_start(clock.epoch_hours(dst_gap_time)),
        clock.seconds_between(
            midnight, clock.timestamp_literal(datetime(2024, 3, 31, 4))
        ),
        clock.epoch_microseconds(dst_gap_time) - clock.epoch_microseconds(midnight),
    )
    assert tuple(result_df.first()) == (
        datetime(2024, 3, 31, 2),
        4 * 3600,
        9000 * 10**6,
    )


def test_location_keys_are_unique_per_coordinate_pair(spark):
    magnitudes = (
        "0.0000001",
        "5",
        "179.9999999",
        "180",
        "180.0000001",
        "99999.9999999",
    )
    coordinates = [
        None,
        Decimal(0),
        *(Decimal(sign + m) for m in magnitudes for sign in "+-"),
    ]
    points_df = spark.createDataFrame(
        list(product(coordinates, coordinates)),
        "latitude decimal(12,7), longitude decimal(12,7)",
    )
    location_ids = {key for (key,) in values(points_df, keys.location_id())}
    assert len(location_ids) == len(coordinates) ** 2 and None not in location_ids


def test_surrogate_keys_are_stable_across_releases(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-01-02 03:00:00.000001' AS index_record_ts, "
        "CAST(10.5 AS DECIMAL(12,7)) AS latitude, CAST(-20.25 AS DECIMAL(12,7)) AS longitude"
    )
    assert values(df, keys.date_id(), keys.location_id()) == [
        (1704164400000001, 105_000_000 * 3_600_000_003 - 202_500_000)
    ]


def test_record_parsing_preserves_number_formatting(spark):
    literals = ["12.50", "1e2", "-0", "0.00001", "12345678.5", "1" * 40]
    payloads = [
        f'{{"records": [{{"a" :\n{number}, "b": "x\\": 1.50, y"}}]}}'
        for number in literals
    ]
    parsed = evaluate(
        spark, documents.parse_records_verbatim("x", ["a", "b"])[0], payloads
    )
    assert [tuple(fields) for fields in parsed] == [
        (n, 'x": 1.50, y') for n in literals
    ]


def test_non_object_elements_parse_as_records_with_null_fields(spark):
    payloads = [
        '{"records": [5, {"a": 1.50}, "x", null]}',
        '{"records": {"a": 1}}',
        "[]",
        "{bad",
    ]
    assert evaluate(spark, documents.record_count("x"), payloads) == [4, 0, 0, 0]
    assert evaluate(
        spark, documents.parse_records_verbatim("x", ["a"])["a"], payloads[:1]
    ) == [[None, "1.50", None, None]]
