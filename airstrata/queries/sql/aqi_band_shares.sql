-- uses: unrated=given_hours, rated
SELECT *, station_rows / sum(station_rows) OVER (PARTITION BY country, state, city, month_start) AS share
FROM (
    SELECT
        country, state, city, date_trunc('month', index_record_ts)::DATE AS month_start,
        CASE
            WHEN sub_index_count < 3 THEN 0 WHEN aqi <= 50 THEN 1 WHEN aqi <= 100 THEN 2
            WHEN aqi <= 200 THEN 3 WHEN aqi <= 300 THEN 4 WHEN aqi <= 400 THEN 5 ELSE 6
        END::BIGINT AS band,
        count(*) AS station_rows
    FROM rated
    GROUP BY ALL
)
