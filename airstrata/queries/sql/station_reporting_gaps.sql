WITH reports AS (
    SELECT DISTINCT country, state, city, station, date_trunc('hour', index_record_ts)::TIMESTAMP AS hour
    FROM station_hours
),
gaps AS (
    SELECT
        country, state, city, station,
        lag(hour) OVER (PARTITION BY country, state, city, station ORDER BY hour) AS last_seen_hour,
        hour AS next_seen_hour,
        date_diff('hour', last_seen_hour, next_seen_hour) - 1 AS missing_hours
    FROM reports
    QUALIFY missing_hours > 0
)
SELECT *, (
    SELECT count(*) FROM (SELECT DISTINCT hour FROM reports)
    WHERE hour > last_seen_hour AND hour < next_seen_hour
) AS own_missing_hours
FROM gaps
