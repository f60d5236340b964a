-- uses: scored
SELECT
    reading_day, floor(latitude * 10)::BIGINT AS cell_y, floor(longitude * 10)::BIGINT AS cell_x,
    count(*) AS scored_rows, count(DISTINCT (latitude, longitude)) AS points,
    avg(aqi) AS mean_aqi, max(aqi) AS max_aqi
FROM scored
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
