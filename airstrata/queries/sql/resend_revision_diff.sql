-- uses: documents, records
WITH sides AS (
    SELECT
        recency, {'index_record_ts': index_record_ts, 'country': country, 'state': state,
            'city': city, 'station': station, 'pollutant_id': pollutant_id} AS reading,
        max(pollutant_avg) AS value
    FROM records
    WHERE documents > 1
    GROUP BY ALL
)
SELECT
    unnest(coalesce(newer.reading, older.reading)),
    CASE WHEN older.recency IS NULL THEN 'added' WHEN newer.recency IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    older.value AS old_value,
    newer.value AS new_value
FROM (FROM sides WHERE recency = 1) AS newer
FULL JOIN (FROM sides WHERE recency = 2) AS older
    ON newer.reading IS NOT DISTINCT FROM older.reading
WHERE older.recency IS NULL OR newer.recency IS NULL OR older.value IS DISTINCT FROM newer.value
