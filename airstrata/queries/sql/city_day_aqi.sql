-- uses: hour_rows=given_hours, unrated=city_days, rated
SELECT * EXCLUDE (highest, sub_index_count) FROM rated
