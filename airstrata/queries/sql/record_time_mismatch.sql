-- uses: documents, records
SELECT
    id, index_record_ts,
    count(*) AS records,
    count(*) FILTER (updated < index_record_ts) AS earlier,
    count(*) FILTER (updated > index_record_ts) AS later,
    count(*) FILTER (updated IS NULL) AS unreadable,
    min(updated) AS oldest_update
FROM (
    SELECT *, CASE WHEN regexp_full_match(last_update, '\d\d-\d\d-\d{4} \d\d:\d\d:\d\d')
        THEN try_strptime(last_update, '%d-%m-%Y %H:%M:%S') END AS updated
    FROM records
)
GROUP BY ALL
HAVING earlier + later + unreadable > 0
