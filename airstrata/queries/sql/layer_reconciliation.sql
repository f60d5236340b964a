-- uses: documents, records, clean_records
SELECT
    index_record_ts,
    documents,
    (SELECT count(*) FROM records r WHERE r.index_record_ts = d.index_record_ts AND r.id <> d.id)
        AS superseded_records,
    record_count AS declared_records,
    found AS found_records,
    found - (SELECT count(*) FROM clean_records c WHERE c.id = d.id) AS rejected_records,
    (
        SELECT count(*) FROM clean_records c
        WHERE c.id = d.id
            AND coalesce(pollutant_id, '') NOT IN ('PM2.5', 'PM10', 'SO2', 'NO2', 'NH3', 'CO', 'OZONE')
    ) AS unmapped_records,
    (
        SELECT count(DISTINCT (country, state, city, station, latitude, longitude))
        FROM clean_records c WHERE c.id = d.id
    ) AS station_rows
FROM documents d
WHERE recency = 1
