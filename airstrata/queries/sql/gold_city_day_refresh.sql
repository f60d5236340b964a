-- uses: hour_rows=current_hours, unrated=city_days, rated
SELECT * EXCLUDE (highest, sub_index_count) FROM rated
