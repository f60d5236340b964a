SELECT
    *,
    row_number() OVER newest_first AS recency,
    count(*) OVER (PARTITION BY index_record_ts) AS documents,
    coalesce(json_array_length(json_data, '$.records'), 0)::BIGINT AS found
FROM raw_aqi
WINDOW newest_first AS (
    PARTITION BY index_record_ts
    ORDER BY _stg_file_load_ts DESC NULLS LAST, _stg_file_name DESC NULLS LAST, id DESC
)
