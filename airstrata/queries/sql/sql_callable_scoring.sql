-- uses: readings, unrated=greatest_numbers, rated
SELECT
    index_record_ts, country, state, city, station, latitude, longitude,
    known_values, prominent_pollutant, sub_index_count
FROM rated
