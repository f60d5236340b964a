-- uses: flat=given_records, unrated=transposed, rated
SELECT * EXCLUDE (raw_id, highest, sub_index_count) FROM rated
