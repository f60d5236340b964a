-- uses: unrated=all_versions, rated
WITH figures AS (
    SELECT
        index_record_ts, country, state, city, station, restated_at, max(aqi) AS aqi,
        dense_rank() OVER (PARTITION BY index_record_ts ORDER BY restated_at NULLS FIRST) AS number
    FROM rated
    GROUP BY index_record_ts, country, state, city, station, restated_at
), grid AS (
    SELECT
        s.*, v.restated_at, v.number, f.aqi,
        lag(f.aqi) OVER (
            PARTITION BY s.index_record_ts, s.country, s.state, s.city, s.station ORDER BY v.number
        ) AS earlier_aqi
    FROM (SELECT DISTINCT index_record_ts, country, state, city, station FROM figures) s
    JOIN (SELECT DISTINCT index_record_ts, restated_at, number FROM figures) v
        ON v.index_record_ts = s.index_record_ts
    LEFT JOIN figures f
        ON f.index_record_ts = s.index_record_ts AND f.number = v.number
        AND [f.country, f.state, f.city, f.station]
            IS NOT DISTINCT FROM [s.country, s.state, s.city, s.station]
)
SELECT
    index_record_ts, country, state, city, station, restated_at AS valid_from,
    lead(restated_at) OVER (
        PARTITION BY index_record_ts, country, state, city, station ORDER BY number
    ) AS valid_to,
    aqi
FROM grid
WHERE aqi IS DISTINCT FROM earlier_aqi
QUALIFY aqi IS NOT NULL
