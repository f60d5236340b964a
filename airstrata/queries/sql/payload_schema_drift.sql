-- uses: documents, records
SELECT
    json_version, field.key AS field_name,
    CASE field.type
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
    END AS json_type,
    count(*) AS records,
    count(DISTINCT records.id) AS documents,
    min(index_record_ts) AS first_seen,
    max(index_record_ts) AS last_seen
FROM records, json_each(record) AS field
WHERE json_type(record) = 'OBJECT'
GROUP BY 1, 2, 3
