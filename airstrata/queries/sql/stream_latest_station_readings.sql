-- uses: readings
SELECT
    country, spaced_state AS state, city, station, pollutant_id, index_record_ts,
    avg_number::DOUBLE AS value
FROM readings
WHERE is_known AND avg_number IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY country, spaced_state, city, station, pollutant_id
    ORDER BY index_record_ts DESC, avg_number DESC
)
