SELECT
    *,
    record ->> '$.country' AS country,
    record ->> '$.state' AS state,
    record ->> '$.city' AS city,
    record ->> '$.station' AS station,
    record ->> '$.pollutant_id' AS pollutant_id,
    record ->> '$.pollutant_max' AS pollutant_max,
    record ->> '$.pollutant_min' AS pollutant_min,
    record ->> '$.pollutant_avg' AS pollutant_avg,
    record ->> '$.last_update' AS last_update,
    record ->> '$.latitude' AS latitude_text,
    record ->> '$.longitude' AS longitude_text,
    TRY_CAST(latitude_text AS DECIMAL(12, 7)) AS latitude,
    TRY_CAST(longitude_text AS DECIMAL(12, 7)) AS longitude,
    latitude IS NULL AND latitude_text IS NOT NULL AS bad_latitude,
    longitude IS NULL AND longitude_text IS NOT NULL AS bad_longitude
FROM (
    SELECT
        * EXCLUDE (json_data),
        unnest(json_extract(json_data, '$.records[*]')) AS record,
        unnest(range(found)) AS record_index
    FROM documents
)
