-- uses: unrated=given_hours, rated
SELECT
    country, state, city, station, index_record_ts, prominent_pollutant, aqi,
    date_sub('minute', index_record_ts, max(index_record_ts) OVER ()) AS minutes_behind,
    minutes_behind > 120 AS is_stale
FROM rated
QUALIFY 1 = row_number() OVER (
    PARTITION BY country, state, city, station
    ORDER BY index_record_ts DESC, aqi DESC,
        list_position(['PM25', 'PM10', 'SO2', 'NO2', 'NH3', 'CO', 'O3'], prominent_pollutant)
)
