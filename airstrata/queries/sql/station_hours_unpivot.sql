-- uses: unrated=levels, rated
SELECT
    index_record_ts, country, state, city, station, latitude, longitude,
    pollutant, value, pollutant = prominent_pollutant AS is_prominent
FROM rated
WHERE value <> 0
