-- uses: unrated=given_hours, rated
SELECT
    country, state, aqi_year, aqi_quarter, prominent_pollutant,
    count(*) AS scored_rows,
    count(*) / sum(count(*)) OVER same_quarter AS share,
    avg(aqi) AS mean_aqi,
    count(*) = max(count(*)) OVER same_quarter AS is_leading
FROM (SELECT *, year(index_record_ts) AS aqi_year, quarter(index_record_ts) AS aqi_quarter FROM rated)
WHERE sub_index_count = 3
GROUP BY 1, 2, 3, 4, 5
WINDOW same_quarter AS (PARTITION BY country, state, aqi_year, aqi_quarter)
