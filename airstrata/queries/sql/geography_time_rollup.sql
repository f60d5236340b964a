-- uses: scored
SELECT
    ['all', 'country', 'state', 'city'][depth + 1] AS geo_level,
    period_level,
    date_trunc(period_level, index_record_ts)::DATE AS period_start,
    if(depth >= 1, s.country, NULL) AS country,
    if(depth >= 2, s.state, NULL) AS state,
    if(depth >= 3, s.city, NULL) AS city,
    count(*) AS scored_rows,
    count(DISTINCT (s.country, s.state, s.city, s.station)) AS stations,
    avg(aqi) AS mean_aqi,
    max(aqi) AS max_aqi
FROM (
    SELECT *, unnest(['year', 'quarter', 'month']) AS period_level
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM scored)
) AS s
GROUP BY 1, 2, 3, 4, 5, 6
