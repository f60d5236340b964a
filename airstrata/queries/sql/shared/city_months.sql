SELECT country, state, city, month_start, count(*) AS scored_rows, sum(aqi) / count(*) AS mean_aqi
FROM scored
GROUP BY ALL
