import math
import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from airstrata.operators import joins
from airstrata.operators.components import find_connected_components
from airstrata.operators.grouping import (
    MergeableAggregate,
    sorted_aggregate,
    with_group_totals,
)
from airstrata.operators.neighbours import find_nearest_neighbours
from airstrata.operators.ordering import with_rank, with_running_total
from airstrata.operators.quantiles import exact_percentiles
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan, values

POINT_SCHEMA = "latitude decimal(12,7), longitude decimal(12,7)"


@pytest.fixture
def skewed(spark, settings):
    """Disable AQE partition coalescing and return a DataFrame skewed towards one hot key."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    key_choices = ("hot", "hot", "hot", None)
    value_choices = (None, *range(9))
    rows = [
        (n, rng.choice((*key_choices, f"k{n % 40}")), rng.choice(value_choices))
        for n in range(900)
    ]
    return spark.createDataFrame(rows, "id long, key string, value long")


@pytest.mark.parametrize("descending", [False, True])
def test_with_rank_matches_window_functions(skewed, descending):
    direction = F.desc if descending else F.asc
    window = Window.partitionBy("key").orderBy(direction("value"), direction("id"))
    expected = skewed.select(
        "*",
        F.row_number().over(window),
        F.count("*").over(Window.partitionBy("key")),
        F.lag("value").over(window),
        F.first("id").over(window),
    )
    result = with_rank(
        skewed,
        ["key"],
        ["value", "id"],
        descending=descending,
        previous={"before": "value"},
        leading={"top": "id"},
    )
    assert values(result) == values(expected)


def test_ties_share_a_rank(skewed):
    expected = skewed.select(
        "id", F.rank().over(Window.partitionBy("key").orderBy("value"))
    )
    assert values(with_rank(skewed, ["key"], ["value"]), "id", "rank") == values(
        expected
    )


def test_with_rank_treats_weights_as_row_counts(skewed):
    weighted_df = skewed.withColumn("copies", F.col("id") % 3 + 1)
    window = Window.partitionBy("key")
    preceding_weight = F.sum("copies").over(window.orderBy("id")) - F.col("copies")
    expected = weighted_df.select(
        "id", preceding_weight + 1, F.sum("copies").over(window)
    )
    result = with_rank(weighted_df, ["key"], ["id"], weight="copies")
    assert values(result, "id", "rank", "group_rows") == values(expected)


def test_with_rank_distributes_hot_key_across_partitions(skewed, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    hot_key_df = with_rank(skewed, ["key"], ["id"]).filter("key = 'hot'")
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in values(hot_key_df, "spark_partition_id()", "rank")
    )
    assert len(partition_sizes) > 2


def test_running_total(skewed):
    totals_df = with_running_total(skewed, ["id"], "id", "total")
    assert values(totals_df, "id", "total") == list(enumerate(accumulate(range(900))))


def test_group_totals_match_window_aggregates(skewed):
    window = Window.partitionBy("key")
    expected = skewed.select("*", F.sum("value").over(window), F.min("id").over(window))
    aggregates = {
        "total": MergeableAggregate(F.sum, "value"),
        "first": MergeableAggregate(F.min, "id"),
    }
    assert values(with_group_totals(skewed, ["key"], "id", **aggregates)) == values(
        expected
    )


def test_hash_collision_does_not_merge_groups(spark):
    # Spark's hash skips nulls, so these two keys collide.
    df = spark.createDataFrame(
        [(None, "a", "1"), ("a", None, "2")] * 2, ["x", "y", "text"]
    )
    result = sorted_aggregate(df, ["x", "y"], F.max("text"))
    assert values(result) == [(None, "a", "1"), ("a", None, "2")]


def test_join_with_own_aggregate_uses_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = spark.range(100_000).selectExpr("id", "IF(id % 10 = 0, id, 0) AS key")
    joined_df = joins.null_safe_join(df, df.groupBy("key").count(), ["key"], "left")
    totals_df = joined_df.agg(F.sum("count"), F.max("id"))
    assert tuple(totals_df.collect()[0]) == (90_001**2 + 9_999, 99_999)
    assert "skew=true" in get_physical_plan(totals_df)


def test_only_small_dataframes_are_broadcast(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)

    def is_broadcast(rows: int, name_length: int) -> bool:
        right_df = spark.range(rows).withColumn("name", F.lit("x" * name_length))
        return "Broadcast" in get_physical_plan(
            spark.range(100).join(joins.broadcast_if_small(right_df), "id")
        )

    assert is_broadcast(rows=10, name_length=10)
    assert not is_broadcast(rows=11, name_length=10)
    assert not is_broadcast(rows=2, name_length=500)


def test_exact_percentiles_use_nearest_rank(spark):
    group_sizes = (1, 2, 10, 50, 99, 100, 150)
    df = spark.createDataFrame(
        [(n, v // 2) for n in group_sizes for v in range(n)], "n long, v long"
    )
    percentiles = {"p7": 7, "p50": 50, "p98": 98, "p100": 100}
    expected = [
        (n, n, *((-(-p * n // 100) - 1) // 2 for p in percentiles.values()))
        for n in group_sizes
    ]
    assert values(exact_percentiles(df, ["n"], "v", percentiles)) == expected


def make_test_graphs():
    rng = random.Random(2)
    shuffled = rng.sample(range(400), 400)
    return {
        "empty": [],
        "loops_and_repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
        "sorted_chain": [(n, n + 1) for n in range(300)],
        "shuffled_chain": list(zip(shuffled, shuffled[1:])),
        "star_around_the_largest": [(n, 999) for n in range(300)],
        "random": [(rng.randrange(600), rng.randrange(600)) for _ in range(350)],
    }


@pytest.mark.parametrize("edges", make_test_graphs().values(), ids=make_test_graphs())
def test_connected_components_match_brute_force(spark, edges):
    roots = brute_force.components([node for edge in edges for node in edge], edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        values(
            find_connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
        == expected
    )


def brute_force_nearest_neighbors(
    points: set[tuple[Decimal, Decimal]], k: int, max_distance_km: float
):
    def haversine_km(a, b) -> float:
        delta_lon = abs(b[1] - a[1])
        sin_half_dlat = math.sin(math.radians(abs(b[0] - a[0])) / 2)
        sin_half_dlon = math.sin(math.radians(min(delta_lon, 360 - delta_lon)) / 2)
        cos_lat_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
        return (
            2
            * 6371
            * math.asin(
                math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2)
            )
        )

    for point in points:
        neighbours = sorted(
            (haversine_km(point, other), *other) for other in points - {point}
        )
        for rank, (distance_km, *other) in enumerate(neighbours[:k], start=1):
            if distance_km <= max_distance_km:
                yield (*point, rank, *other, distance_km)


def test_nearest_neighbours_match_brute_force(spark):
    rng = random.Random(3)
    points = {(Decimal(y) / 100, Decimal(x) / 100) for y in range(5) for x in range(5)}
    clusters = [(40, 7, spread) for spread in (1e-6, 1e-3, 0.1, 2)]
    for y, x, spread in [*clusters, (-20, 180, 0.4), (89.9, 0, 0.09)]:
        for _ in range(60):
            longitude = (
                rng.uniform(-180, 180) if y > 89 else x + rng.uniform(-spread, spread)
            )
            coordinates = (
                y + rng.uniform(-spread, spread),
                (longitude + 180) % 360 - 180,
            )
            points.add(
                tuple(Decimal(f"{coordinate:.7f}") for coordinate in coordinates)
            )
    result = find_nearest_neighbours(
        spark.createDataFrame(list(points), POINT_SCHEMA), 3, 50.0
    )
    assert_same_rows(result.collect(), brute_force_nearest_neighbors(points, 3, 50.0))


def test_nearest_neighbours_on_dense_grid_too_large_for_cross_join(spark):
    grid_df = spark.range(200**2).selectExpr(
        "CAST(id DIV 200 * 0.0000003 AS DECIMAL(12,7)) AS latitude",
        "CAST(id % 200 * 0.0000005 AS DECIMAL(12,7)) AS longitude",
    )
    nearest_df = find_nearest_neighbours(grid_df, 3, 50.0).filter("neighbour_rank = 1")
    offsets_df = nearest_df.selectExpr(
        "abs(neighbour_latitude - latitude) AS north",
        "neighbour_longitude - longitude AS east",
    )
    assert values(offsets_df.groupBy("north", "east").count()) == [
        (Decimal("3e-7"), 0, 200**2)
    ]
