-- uses: facts=current_hours, unrated=city_hours, rated
SELECT * EXCLUDE (highest, sub_index_count) FROM rated
