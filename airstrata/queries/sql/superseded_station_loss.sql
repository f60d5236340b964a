-- uses: documents, records
SELECT
    index_record_ts, country, state, city, station,
    winner.id AS winner_id,
    count(DISTINCT records.id) AS documents,
    arg_min(records.id, records.recency) AS recover_from_id
FROM records
JOIN (SELECT index_record_ts, id FROM documents WHERE recency = 1) AS winner USING (index_record_ts)
GROUP BY ALL
HAVING min(records.recency) > 1
