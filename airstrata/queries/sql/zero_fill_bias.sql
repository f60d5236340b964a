-- uses: levels
SELECT
    country, state, city, date_trunc('month', index_record_ts)::DATE AS month_start, pollutant,
    count(*) AS station_rows,
    count(*) FILTER (value = 0) AS zero_rows,
    avg(value) AS mean_with_zeros,
    avg(value) FILTER (value <> 0) AS mean_without_zeros
FROM levels
GROUP BY ALL
