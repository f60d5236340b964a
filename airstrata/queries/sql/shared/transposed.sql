-- The rows of flat as station hours.
SELECT
    index_record_ts, country, replace(state, '_', ' ') AS state, city, station, latitude, longitude,
    round(pm25::DECIMAL(38, 20))::BIGINT AS pm25_avg,
    round(pm10::DECIMAL(38, 20))::BIGINT AS pm10_avg,
    round(so2::DECIMAL(38, 20))::BIGINT AS so2_avg,
    round(no2::DECIMAL(38, 20))::BIGINT AS no2_avg,
    round(nh3::DECIMAL(38, 20))::BIGINT AS nh3_avg,
    round(co::DECIMAL(38, 20))::BIGINT AS co_avg,
    round(o3::DECIMAL(38, 20))::BIGINT AS o3_avg,
    raw_id
FROM (
    SELECT
        index_record_ts, country, state, city, station, latitude, longitude, raw_id,
        coalesce(nullif(max(pollutant_avg) FILTER (pollutant_id = 'PM2.5'), 'NA'), '0') AS pm25,
        coalesce(nullif(max(pollutant_avg) FILTER (pollutant_id = 'PM10'), 'NA'), '0') AS pm10,
        coalesce(nullif(max(pollutant_avg) FILTER (pollutant_id = 'SO2'), 'NA'), '0') AS so2,
        coalesce(nullif(max(pollutant_avg) FILTER (pollutant_id = 'NO2'), 'NA'), '0') AS no2,
        coalesce(nullif(max(pollutant_avg) FILTER (pollutant_id = 'NH3'), 'NA'), '0') AS nh3,
        coalesce(nullif(max(pollutant_avg) FILTER (pollutant_id = 'CO'), 'NA'), '0') AS co,
        coalesce(nullif(max(pollutant_avg) FILTER (pollutant_id = 'OZONE'), 'NA'), '0') AS o3
    FROM flat
    GROUP BY ALL
)
WHERE list_bool_and(list_transform(
    [pm25, pm10, so2, no2, nh3, co, o3],
    lambda value: regexp_full_match(value, '-?[0-9]{1,9}([.][0-9]+)?')
))
