-- uses: readings
WITH series AS (
    SELECT
        country, spaced_state AS state, city, station, pollutant_id, index_record_ts,
        (max(avg_number) FILTER (avg_number > 0))::DOUBLE AS measured,
        if(measured IS NULL, NULL, epoch(index_record_ts)) AS measured_at
    FROM readings
    WHERE is_known
    GROUP BY 1, 2, 3, 4, 5, 6
),
ends AS (
    SELECT
        *,
        last_value(measured IGNORE NULLS) OVER forward AS v0,
        last_value(measured_at IGNORE NULLS) OVER forward AS t0,
        last_value(measured IGNORE NULLS) OVER backward AS v1,
        last_value(measured_at IGNORE NULLS) OVER backward AS t1,
        CASE WHEN measured IS NOT NULL THEN 'measured' WHEN t1 - t0 <= 6 * 3600 THEN 'interpolated'
            ELSE 'default' END AS source
    FROM series
    WINDOW
        forward AS (PARTITION BY country, state, city, station, pollutant_id ORDER BY index_record_ts),
        backward AS (
            PARTITION BY country, state, city, station, pollutant_id ORDER BY index_record_ts DESC
        )
)
SELECT
    country, state, city, station, pollutant_id, index_record_ts,
    CASE source
        WHEN 'measured' THEN measured
        WHEN 'interpolated' THEN v0 + (v1 - v0) * (epoch(index_record_ts) - t0) / (t1 - t0)
        ELSE 0
    END AS value,
    source
FROM ends
