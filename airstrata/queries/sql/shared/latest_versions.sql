-- The rows of the later of each time's file and restatements.
WITH latest AS (
    SELECT * FROM (
        SELECT index_record_ts, 'file' AS source, max(_stg_file_load_ts) AS version_at
        FROM pollutant_readings
        GROUP BY ALL
        UNION
        SELECT index_record_ts, 'restatement', restated_at FROM restated_hours
    )
    QUALIFY row_number() OVER (
        PARTITION BY index_record_ts ORDER BY version_at DESC NULLS LAST, source DESC
    ) = 1
)
SELECT * EXCLUDE (raw_id) FROM transposed JOIN latest USING (index_record_ts) WHERE source = 'file'
UNION ALL
SELECT * EXCLUDE (restated_at)
FROM restated_hours JOIN latest USING (index_record_ts)
WHERE source = 'restatement' AND restated_at = version_at
