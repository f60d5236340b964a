-- uses: unrated=given_hours, rated
SELECT
    country, state, city, station, date_trunc('month', index_record_ts)::DATE AS month_start,
    sub_index_count,
    count(*) AS station_rows,
    count(*) FILTER (pm25_avg <= 0 AND pm10_avg <= 0) AS without_pm,
    max(highest) AS highest_average
FROM rated
GROUP BY ALL
