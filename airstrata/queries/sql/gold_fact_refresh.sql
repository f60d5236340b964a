-- uses: unrated=current_hours, rated
SELECT * EXCLUDE (highest, sub_index_count, restated_at), restated_at FROM rated
