-- uses: documents
SELECT
    id,
    CASE WHEN recency > 1 AND _copy_data_ts < max(_copy_data_ts) OVER () - INTERVAL 24 HOURS
        THEN 'archive' ELSE 'raw'
    END AS stored_in,
    index_record_ts, record_count, json_version,
    _stg_file_name, _stg_file_load_ts, _stg_file_md5, _copy_data_ts,
    md5(json_data) AS document_md5
FROM documents
