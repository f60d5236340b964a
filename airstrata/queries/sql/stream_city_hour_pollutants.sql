-- uses: readings
SELECT
    country, spaced_state AS state, city,
    date_trunc('hour', index_record_ts)::TIMESTAMP AS hour_start, pollutant_id,
    count(*) AS readings, avg(avg_number) AS mean_value, max(avg_number)::DOUBLE AS max_value
FROM (
    SELECT DISTINCT
        index_record_ts, country, spaced_state, city, station, latitude, longitude,
        pollutant_id, pollutant_avg, avg_number
    FROM readings
    WHERE is_known AND avg_number IS NOT NULL
)
GROUP BY ALL
