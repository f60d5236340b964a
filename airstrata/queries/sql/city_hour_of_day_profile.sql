-- uses: scored
SELECT *, rank() OVER (PARTITION BY country, state, city, is_weekend ORDER BY mean_aqi) AS clean_rank
FROM (
    SELECT
        country, state, city,
        dayname(index_record_ts) IN ('Saturday', 'Sunday') AS is_weekend,
        hour(index_record_ts) AS hour_of_day,
        count(*) AS scored_rows,
        sum(aqi) / count(*) AS mean_aqi
    FROM scored
    GROUP BY ALL
)
