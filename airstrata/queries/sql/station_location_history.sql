WITH positions AS (
    SELECT country, state, city, station, index_record_ts, max([latitude, longitude]) AS position
    FROM station_hours
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
),
moves AS (
    SELECT
        *,
        position IS DISTINCT FROM lag(position) OVER in_order AS moved,
        lead(index_record_ts) OVER in_order AS next_time
    FROM positions
    WINDOW in_order AS (PARTITION BY country, state, city, station ORDER BY index_record_ts)
)
SELECT
    country, state, city, station, version, position[1] AS latitude, position[2] AS longitude,
    min(index_record_ts) AS valid_from,
    last(next_time ORDER BY index_record_ts) AS valid_to,
    count(*) AS reading_times
FROM (
    SELECT *, count(*) FILTER (moved)
        OVER (PARTITION BY country, state, city, station ORDER BY index_record_ts) AS version
    FROM moves
)
GROUP BY ALL
