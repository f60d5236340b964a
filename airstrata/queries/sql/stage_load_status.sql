SELECT
    coalesce(file_name, _stg_file_name) AS file_name,
    CASE
        WHEN count(file_name) = 0 THEN 'not_staged'
        WHEN count(id) = 0 THEN 'waiting'
        WHEN bool_or(md5(content) = _stg_file_md5) THEN 'loaded'
        ELSE 'rewritten'
    END AS status,
    count(id) AS times_loaded,
    max(_copy_data_ts) AS last_copied
FROM stage_files
FULL JOIN (SELECT * FROM raw_aqi WHERE _stg_file_name IS NOT NULL) ON file_name = _stg_file_name
GROUP BY 1
