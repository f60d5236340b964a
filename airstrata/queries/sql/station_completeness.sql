-- uses: readings
SELECT
    country, spaced_state AS state, city, station, reading_day, code AS pollutant_id, expected_times,
    count(DISTINCT index_record_ts) FILTER (r.pollutant_id = code) AS reported_times,
    count(DISTINCT index_record_ts) FILTER (r.pollutant_id = code AND avg_number IS NOT NULL)
        AS valued_times,
    valued_times / expected_times AS completeness
FROM (
    SELECT
        *, index_record_ts::DATE AS reading_day,
        unnest(['PM2.5', 'PM10', 'SO2', 'NO2', 'NH3', 'CO', 'OZONE']) AS code
    FROM readings
) AS r
JOIN (
    SELECT index_record_ts::DATE AS reading_day, count(DISTINCT index_record_ts) AS expected_times
    FROM readings GROUP BY 1
) USING (reading_day)
GROUP BY 1, 2, 3, 4, 5, 6, 7
