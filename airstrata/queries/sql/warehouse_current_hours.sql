-- uses: flat=given_records, transposed, unrated=latest_versions, rated
SELECT
    * EXCLUDE (highest, sub_index_count, prominent_pollutant, source, version_at),
    source, version_at
FROM rated
