-- uses: documents, records, unrated=repaired, rated
SELECT * EXCLUDE (raw_id, highest, sub_index_count), raw_id FROM rated
