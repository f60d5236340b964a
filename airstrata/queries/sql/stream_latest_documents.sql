-- uses: documents
SELECT
    index_record_ts, id AS raw_id, _stg_file_name, _stg_file_load_ts,
    found AS records_found, documents AS documents_seen
FROM documents
WHERE recency = 1
