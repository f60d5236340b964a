"""Tests for reports with no exact SQL equivalent and edge cases the shared tables don't cover."""

import math
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import combinations

from airstrata.columns import PLACE_COLUMNS, TIME_COLUMN
from airstrata.queries import reports
from airstrata.reports import cities, maps, network, reshaping
from tests import brute_force
from tests.support import (
    NOON,
    assert_same_rows,
    run_duckdb_query,
    read_rows,
    table,
    values,
)

HOUR = timedelta(hours=1)


def test_identity_groups_match_brute_force(spark, data_dir):
    timestamps = defaultdict(list)
    for row in read_rows(data_dir, "station_hours"):
        timestamps[tuple(row[name] for name in PLACE_COLUMNS)].append(row[TIME_COLUMN])
    locations = list(timestamps)

    def are_linked(a: tuple, b: tuple) -> bool:
        if None not in a[4:] and a[4:] == b[4:]:
            return True
        both_named = None not in (a[3], b[3])
        return (
            both_named
            and a[:3] == b[:3]
            and a[3].strip(" ").lower() == b[3].strip(" ").lower()
        )

    node_ids = range(len(locations))
    edges = [
        (a, b)
        for a, b in combinations(node_ids, 2)
        if are_linked(locations[a], locations[b])
    ]
    groups = defaultdict(list)
    for node_id, root in brute_force.components(list(node_ids), edges).items():
        groups[root].append(locations[node_id])
    expected = [
        (
            *location,
            len(group),
            sum(len(timestamps[loc]) for loc in group),
            min(min(timestamps[loc]) for loc in group),
        )
        for group in groups.values()
        for location in group
    ]

    result = reports.station_identity_groups(spark, data_dir)
    assert_same_rows(result.drop("group_id").collect(), expected)
    actual_groups = defaultdict(set)
    for *location, group_id in values(result, *PLACE_COLUMNS, "group_id"):
        actual_groups[group_id].add(tuple(location))
    assert set(map(frozenset, actual_groups.values())) == set(
        map(frozenset, groups.values())
    )


def test_long_chain_of_moves_and_renames_resolves_to_one_identity(spark):
    chained_rows = [
        {"station": f"S{n // 2}", "latitude": Decimal((n + 1) // 2)} for n in range(120)
    ]
    isolated_rows = [
        {"station": None, "latitude": None, "city": city} for city in ("Avon", "Brill")
    ]
    groups_df = network.resolve_station_identities(
        table(spark, "station_hours", chained_rows + isolated_rows)
    )
    assert values(groups_df.groupBy("group_places").count()) == [(1, 2), (120, 120)]


def test_serpentine_region_is_labelled_by_its_minimum_cell(spark):
    cells = [(y, x) for y in range(0, 20, 2) for x in range(-10, 10)]
    cells += [(y, 10 if y % 4 == 1 else -11) for y in range(1, 19, 2)]
    cell_size = Decimal("0.5")
    rows = [
        {"latitude": y * cell_size, "longitude": x * cell_size, "co_avg": 151}
        for y, x in cells
    ]
    regions_df = maps.find_hotspot_regions(table(spark, "station_hours", rows))
    actual = values(regions_df, "region_y", "region_x", "region_cells")
    assert actual == [(0, -10, len(cells))] * len(cells)


def test_city_ranking_includes_ties_at_cutoff(spark):
    december = NOON - timedelta(days=10)
    rows = [{"city": f"C{n}", "co_avg": 100 + max(n, 4)} for n in range(14)]
    rows += [
        {TIME_COLUMN: december, "city": f"C{n}", "co_avg": 200 - n} for n in range(14)
    ]
    monthly_ranks_df = cities.rank_most_polluted(table(spark, "station_hours", rows))
    ranks = values(
        monthly_ranks_df.filter("month(month_start) = 1"), "city_rank", "previous_rank"
    )
    assert ranks == [(14 - n, n + 1) for n in range(13, 4, -1)] + [
        (10, n) for n in range(1, 6)
    ]


def test_interpolation_fills_gaps_throughout_long_time_series(spark):
    rows = [
        {
            TIME_COLUMN: NOON + n * HOUR,
            "pollutant_avg": str(n + 1) if n % 6 == 1 else "NA",
        }
        for n in range(1, 608)
    ]
    interpolated_df = reshaping.interpolate(table(spark, "pollutant_readings", rows))
    assert values(interpolated_df, TIME_COLUMN, "value") == [
        (NOON + n * HOUR, n + 1) for n in range(1, 608)
    ]


def test_approx_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        """SELECT country, replace(state, '_', ' '), city, pollutant_id,
                  list(pollutant_avg::DOUBLE ORDER BY pollutant_avg::DOUBLE)
           FROM pollutant_readings
           WHERE regexp_full_match(pollutant_avg, '-?[0-9]{1,9}([.][0-9]+)?')
               AND pollutant_id IN ('PM2.5', 'PM10', 'SO2', 'NO2', 'NH3', 'CO', 'OZONE')
           GROUP BY ALL""",
    )
    values_by_group = {row[:4]: row[4] for row in exact.fetchall()}
    estimates = values(reports.approx_city_percentiles(spark, data_dir))
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        sorted_values = values_by_group[row[:4]]
        n = len(sorted_values)
        assert row[4] == n and row[5] <= row[6] <= row[7]
        for quantile, estimate in zip((0.5, 0.9, 0.98), row[5:]):
            min_rank = math.floor((quantile - 0.01) * n)
            max_rank = math.ceil((quantile + 0.01) * n) + 1
            assert (
                sorted_values[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_values[min(max_rank, n) - 1]
            )


def test_approx_coverage_is_within_five_percent(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        """SELECT country, replace(state, '_', ' '), level,
                  if(level = 'all', NULL, date_trunc(replace(level, 'all', 'day'), time)::DATE),
                  count(*), count(DISTINCT (city, station)),
                  count(DISTINCT (city, station, date_trunc('hour', time)))
           FROM (SELECT *, index_record_ts AS time, unnest(['day', 'month', 'all']) AS level
                 FROM pollutant_readings)
           GROUP BY ALL""",
    )
    counts_by_group = {row[:4]: row[4:] for row in exact.fetchall()}
    estimates = values(reports.approx_network_coverage(spark, data_dir))
    assert len(estimates) == len(counts_by_group)
    for row in estimates:
        reading_count, *distinct_counts = counts_by_group[row[:4]]
        assert row[4] == reading_count
        assert all(
            abs(approx - count) <= max(2, 0.05 * count)
            for approx, count in zip(row[5:], distinct_counts)
        )
