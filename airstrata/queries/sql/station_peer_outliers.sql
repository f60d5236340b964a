-- uses: scored
SELECT
    index_record_ts, country, state, city, station, aqi,
    count(*) OVER peers AS city_rows,
    median(aqi) OVER peers AS city_median,
    CASE WHEN aqi > 2 * city_median THEN 'high' WHEN aqi < city_median / 2 THEN 'low' END AS direction
FROM scored
WINDOW peers AS (PARTITION BY country, state, city, index_record_ts)
QUALIFY city_rows >= 3 AND direction IS NOT NULL
