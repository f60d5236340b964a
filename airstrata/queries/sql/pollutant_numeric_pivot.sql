-- uses: readings
SELECT
    index_record_ts, country, state, city, station, latitude, longitude,
    (min(min_number) FILTER (pollutant_id = 'PM2.5'))::DOUBLE AS pm25_min,
    (max(avg_number) FILTER (pollutant_id = 'PM2.5'))::DOUBLE AS pm25_avg,
    (max(max_number) FILTER (pollutant_id = 'PM2.5'))::DOUBLE AS pm25_max,
    (min(min_number) FILTER (pollutant_id = 'PM10'))::DOUBLE AS pm10_min,
    (max(avg_number) FILTER (pollutant_id = 'PM10'))::DOUBLE AS pm10_avg,
    (max(max_number) FILTER (pollutant_id = 'PM10'))::DOUBLE AS pm10_max,
    (min(min_number) FILTER (pollutant_id = 'SO2'))::DOUBLE AS so2_min,
    (max(avg_number) FILTER (pollutant_id = 'SO2'))::DOUBLE AS so2_avg,
    (max(max_number) FILTER (pollutant_id = 'SO2'))::DOUBLE AS so2_max,
    (min(min_number) FILTER (pollutant_id = 'NO2'))::DOUBLE AS no2_min,
    (max(avg_number) FILTER (pollutant_id = 'NO2'))::DOUBLE AS no2_avg,
    (max(max_number) FILTER (pollutant_id = 'NO2'))::DOUBLE AS no2_max,
    (min(min_number) FILTER (pollutant_id = 'NH3'))::DOUBLE AS nh3_min,
    (max(avg_number) FILTER (pollutant_id = 'NH3'))::DOUBLE AS nh3_avg,
    (max(max_number) FILTER (pollutant_id = 'NH3'))::DOUBLE AS nh3_max,
    (min(min_number) FILTER (pollutant_id = 'CO'))::DOUBLE AS co_min,
    (max(avg_number) FILTER (pollutant_id = 'CO'))::DOUBLE AS co_avg,
    (max(max_number) FILTER (pollutant_id = 'CO'))::DOUBLE AS co_max,
    (min(min_number) FILTER (pollutant_id = 'OZONE'))::DOUBLE AS o3_min,
    (max(avg_number) FILTER (pollutant_id = 'OZONE'))::DOUBLE AS o3_avg,
    (max(max_number) FILTER (pollutant_id = 'OZONE'))::DOUBLE AS o3_max
FROM readings
GROUP BY ALL
