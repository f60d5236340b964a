-- uses: scored
SELECT
    country, state, city, station,
    min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hours,
    max(aqi) AS peak_aqi, first(hour_start ORDER BY aqi DESC, hour_start) AS peak_hour,
    avg(aqi) AS mean_aqi
FROM (
    SELECT *, hour_start - INTERVAL 1 HOUR
        * row_number() OVER (PARTITION BY country, state, city, station ORDER BY hour_start) AS spell
    FROM (SELECT country, state, city, station, hour_start, max(aqi) AS aqi FROM scored GROUP BY ALL)
    WHERE aqi > 200
)
GROUP BY country, state, city, station, spell
HAVING hours >= 3
