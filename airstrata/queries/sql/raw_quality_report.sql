-- uses: documents
SELECT
    index_record_ts::DATE AS reading_day, check_name,
    count(*) AS documents, count(*) FILTER (fails) AS failing
FROM (
    SELECT
        *,
        min(id) OVER (PARTITION BY _stg_file_md5) AS first_of_content,
        min(id) OVER (PARTITION BY _stg_file_name) AS first_of_name
    FROM documents
), LATERAL (VALUES
    ('total_mismatch', record_count <> found),
    ('superseded', recency > 1),
    ('missing_audit', _stg_file_name IS NULL OR _stg_file_load_ts IS NULL
        OR _stg_file_md5 IS NULL OR _copy_data_ts IS NULL),
    ('repeated_content', _stg_file_md5 IS NOT NULL AND id > first_of_content),
    ('repeated_name', _stg_file_name IS NOT NULL AND id > first_of_name)
) AS checks(check_name, fails)
GROUP BY 1, 2
