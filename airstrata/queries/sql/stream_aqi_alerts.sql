-- uses: scored
SELECT
    country, state, city, reading_day,
    min(index_record_ts) AS first_time, max(index_record_ts) AS last_time,
    max(aqi) AS peak_aqi, count(DISTINCT [station]) AS stations
FROM scored
WHERE aqi > 300
GROUP BY ALL
