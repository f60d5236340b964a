-- uses: flat=given_records, transposed
SELECT * EXCLUDE (raw_id) FROM transposed
