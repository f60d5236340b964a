WITH newest AS (
    SELECT
        * REPLACE (replace(state, '_', ' ') AS state),
        upper(trim(pollutant_id, ' ')) AS code,
        coalesce(pollutant_avg, record ->> '$.avg_value') AS average,
        CASE WHEN regexp_full_match(average, '-?[0-9]{1,9}([.][0-9]+)?')
            THEN round(average::DECIMAL(38, 20))::BIGINT
        END AS level,
        if(latitude + longitude IS NULL, NULL, [latitude, longitude]) AS position
    FROM records
    QUALIFY recency = min(recency) OVER (
        PARTITION BY index_record_ts, country, replace(state, '_', ' '), city, station
    )
)
SELECT
    index_record_ts, country, state, city, station,
    max(position)[1] AS latitude,
    max(position)[2] AS longitude,
    coalesce(max(level) FILTER (code IN ('PM2.5', 'PM25')), 0) AS pm25_avg,
    coalesce(max(level) FILTER (code = 'PM10'), 0) AS pm10_avg,
    coalesce(max(level) FILTER (code = 'SO2'), 0) AS so2_avg,
    coalesce(max(level) FILTER (code = 'NO2'), 0) AS no2_avg,
    coalesce(max(level) FILTER (code = 'NH3'), 0) AS nh3_avg,
    coalesce(max(level) FILTER (code = 'CO'), 0) AS co_avg,
    coalesce(max(level) FILTER (code IN ('OZONE', 'O3')), 0) AS o3_avg,
    id AS raw_id
FROM newest
GROUP BY ALL
