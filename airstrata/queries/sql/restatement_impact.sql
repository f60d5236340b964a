-- uses: current_hours
WITH versions AS (
    SELECT index_record_ts, count(DISTINCT restated_at) AS versions FROM restated_hours GROUP BY 1
),
sides AS (
    SELECT 'before' AS side, * FROM station_hours
    UNION ALL
    SELECT 'after', * EXCLUDE (restated_at) FROM current_hours
    UNION ALL
    SELECT 'both', * FROM (
        SELECT * FROM station_hours INTERSECT ALL SELECT * EXCLUDE (restated_at) FROM current_hours
    )
)
SELECT
    index_record_ts, versions,
    count(*) FILTER (side = 'before') AS rows_before,
    count(*) FILTER (side = 'after') AS rows_after,
    count(*) FILTER (side = 'both') AS rows_unchanged,
    avg(aqi) FILTER (side = 'before') AS mean_aqi_before,
    avg(aqi) FILTER (side = 'after') AS mean_aqi_after
FROM versions
JOIN (
    SELECT *, CASE
        WHEN (pm25_avg > 0 OR pm10_avg > 0) AND len(list_filter(
            [so2_avg, no2_avg, nh3_avg, co_avg, o3_avg], lambda v: v <> 0
        )) >= 2
        THEN greatest(pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg)
    END AS aqi
    FROM sides
) USING (index_record_ts)
GROUP BY ALL
