-- uses: unrated=exposures, rated
SELECT * EXCLUDE (highest, sub_index_count) FROM rated
