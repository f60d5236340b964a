-- uses: documents, records
SELECT id AS raw_id, record_index, field_name, index_record_ts, _stg_file_name, field_text
FROM records, LATERAL (VALUES
    ('latitude', latitude_text, bad_latitude),
    ('longitude', longitude_text, bad_longitude),
    ('pollutant_avg', pollutant_avg,
        NOT regexp_full_match(pollutant_avg, 'NA|-?[0-9]{1,9}([.][0-9]+)?'))
) AS fields(field_name, field_text, is_bad)
WHERE recency = 1 AND is_bad
