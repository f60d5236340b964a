SELECT
    index_record_ts, country, state, city, station, latitude, longitude,
    count(DISTINCT pollutant_id) FILTER (is_known AND avg_number IS NOT NULL) AS known_values,
    coalesce(round(max(avg_number) FILTER (pollutant_id = 'PM2.5')), 0) AS pm25_avg,
    coalesce(round(max(avg_number) FILTER (pollutant_id = 'PM10')), 0) AS pm10_avg,
    coalesce(round(max(avg_number) FILTER (pollutant_id = 'SO2')), 0) AS so2_avg,
    coalesce(round(max(avg_number) FILTER (pollutant_id = 'NO2')), 0) AS no2_avg,
    coalesce(round(max(avg_number) FILTER (pollutant_id = 'NH3')), 0) AS nh3_avg,
    coalesce(round(max(avg_number) FILTER (pollutant_id = 'CO')), 0) AS co_avg,
    coalesce(round(max(avg_number) FILTER (pollutant_id = 'OZONE')), 0) AS o3_avg
FROM readings
GROUP BY ALL
