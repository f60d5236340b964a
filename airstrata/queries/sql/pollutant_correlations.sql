SELECT
    country, state, city, labels[a] AS pollutant_a, labels[b] AS pollutant_b,
    count(*) FILTER (usable) AS pairs,
    CASE WHEN count(DISTINCT x) FILTER (usable) > 1 AND count(DISTINCT y) FILTER (usable) > 1
        THEN corr(x, y) FILTER (usable) END AS correlation
FROM (
    SELECT *, levels[a] AS x, levels[b] AS y, x > 0 AND y > 0 AS usable
    FROM (
        SELECT *, unnest(range(a + 1, 8)) AS b
        FROM (
            SELECT
                country, state, city, unnest(range(1, 7)) AS a,
                ['PM25', 'PM10', 'SO2', 'NO2', 'NH3', 'CO', 'O3'] AS labels,
                [pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg] AS levels
            FROM station_hours
        )
    )
)
GROUP BY 1, 2, 3, 4, 5
