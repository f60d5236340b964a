-- uses: scored
SELECT DISTINCT
    country, state, city, hour_start,
    avg(aqi) OVER (PARTITION BY country, state, city, hour_start) AS hour_aqi,
    avg(aqi) OVER last_day AS rolling_aqi,
    max(aqi) OVER last_day AS rolling_peak,
    count(DISTINCT hour_start) OVER last_day AS hours_covered
FROM scored
WINDOW last_day AS (
    PARTITION BY country, state, city ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING
)
