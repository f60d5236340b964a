SELECT *, NULL::TIMESTAMP AS restated_at
FROM station_hours
WHERE index_record_ts NOT IN (SELECT index_record_ts FROM restated_hours)
UNION ALL
SELECT * FROM restated_hours
QUALIFY restated_at = max(restated_at) OVER (PARTITION BY index_record_ts)
