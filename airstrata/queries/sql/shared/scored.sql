SELECT
    *,
    greatest(pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg) AS aqi,
    date_trunc('hour', index_record_ts)::TIMESTAMP AS hour_start,
    index_record_ts::DATE AS reading_day,
    date_trunc('month', index_record_ts)::DATE AS month_start
FROM station_hours
WHERE (pm25_avg > 0 OR pm10_avg > 0)
    AND len(list_filter([so2_avg, no2_avg, nh3_avg, co_avg, o3_avg], lambda v: v <> 0)) >= 2
