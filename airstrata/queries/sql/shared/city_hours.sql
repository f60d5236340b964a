-- The rows of facts, averaged per city at their coordinates and clock hour.
SELECT
    date_trunc('hour', index_record_ts)::TIMESTAMP AS measurement_time,
    cities.country, cities.state, cities.city,
    count(*) AS fact_rows,
    round(sum(pm25_avg) / count(*))::BIGINT AS pm25_avg,
    round(sum(pm10_avg) / count(*))::BIGINT AS pm10_avg,
    round(sum(so2_avg) / count(*))::BIGINT AS so2_avg,
    round(sum(no2_avg) / count(*))::BIGINT AS no2_avg,
    round(sum(nh3_avg) / count(*))::BIGINT AS nh3_avg,
    round(sum(co_avg) / count(*))::BIGINT AS co_avg,
    round(sum(o3_avg) / count(*))::BIGINT AS o3_avg
FROM facts
JOIN (SELECT DISTINCT latitude, longitude, country, state, city FROM facts) AS cities
    USING (latitude, longitude)
GROUP BY ALL
