-- uses: documents
SELECT
    id, index_record_ts, _stg_file_name, recency AS latest_file_rank, documents,
    lag(id) OVER in_order AS replaced_by,
    json_data = first_value(json_data) OVER in_order AS same_as_current
FROM documents
WINDOW in_order AS (PARTITION BY index_record_ts ORDER BY recency)
