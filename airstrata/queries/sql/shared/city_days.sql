SELECT
    index_record_ts::DATE AS reading_day, country, state, city,
    count(*) AS station_rows,
    count(DISTINCT hour(index_record_ts)) AS hours,
    round(sum(pm25_avg) / count(*))::BIGINT AS pm25_avg,
    round(sum(pm10_avg) / count(*))::BIGINT AS pm10_avg,
    round(sum(so2_avg) / count(*))::BIGINT AS so2_avg,
    round(sum(no2_avg) / count(*))::BIGINT AS no2_avg,
    round(sum(nh3_avg) / count(*))::BIGINT AS nh3_avg,
    round(sum(co_avg) / count(*))::BIGINT AS co_avg,
    round(sum(o3_avg) / count(*))::BIGINT AS o3_avg
FROM hour_rows
GROUP BY ALL
