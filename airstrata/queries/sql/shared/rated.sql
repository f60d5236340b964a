-- The rows of unrated, with their score.
SELECT
    *,
    greatest(pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg) AS highest,
    (pm25_avg > 0 OR pm10_avg > 0)::BIGINT
        + least(2, len(list_filter([so2_avg, no2_avg, nh3_avg, co_avg, o3_avg], lambda v: v <> 0)))
        AS sub_index_count,
    CASE highest
        WHEN pm25_avg THEN 'PM25' WHEN pm10_avg THEN 'PM10' WHEN so2_avg THEN 'SO2'
        WHEN no2_avg THEN 'NO2' WHEN nh3_avg THEN 'NH3' WHEN co_avg THEN 'CO' ELSE 'O3'
    END AS prominent_pollutant,
    CASE WHEN sub_index_count = 3 THEN highest ELSE 0 END AS aqi
FROM unrated
