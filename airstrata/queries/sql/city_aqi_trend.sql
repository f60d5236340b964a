-- uses: scored
SELECT
    country, state, city,
    count(*) AS days, min(reading_day) AS first_day, max(reading_day) AS last_day,
    avg(daily) AS mean_daily_aqi,
    if(days > 1, 365 * regr_slope(daily, reading_day - DATE '2024-01-01'), NULL) AS slope_per_year
FROM (SELECT country, state, city, reading_day, avg(aqi) AS daily FROM scored GROUP BY ALL)
GROUP BY country, state, city
