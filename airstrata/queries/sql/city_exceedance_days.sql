-- uses: scored
WITH days AS (
    SELECT
        country, state, city, year(reading_day) AS aqi_year, reading_day,
        avg(aqi) > 100 AS is_above
    FROM scored
    GROUP BY ALL
),
starts AS (
    SELECT
        *,
        if(lag(is_above) OVER w AND lag(reading_day) OVER w = reading_day - 1, NULL, reading_day)
            AS start
    FROM days
    WINDOW w AS (PARTITION BY country, state, city, aqi_year ORDER BY reading_day)
),
streaks AS (
    SELECT *, if(is_above, reading_day - max(start) OVER w + 1, 0) AS streak
    FROM starts
    WINDOW w AS (PARTITION BY country, state, city, aqi_year ORDER BY reading_day)
)
SELECT
    country, state, city, aqi_year,
    count(*) AS days, count(*) FILTER (is_above) AS days_above, max(streak) AS longest_streak
FROM streaks
GROUP BY ALL
