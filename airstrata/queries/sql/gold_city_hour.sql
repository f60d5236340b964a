-- uses: facts=given_hours, unrated=city_hours, rated
SELECT
    measurement_time,
    year(measurement_time) AS aqi_year, month(measurement_time) AS aqi_month,
    quarter(measurement_time) AS aqi_quarter, day(measurement_time) AS aqi_day,
    hour(measurement_time) + 1 AS aqi_hour,
    country, state, city, fact_rows,
    pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg, prominent_pollutant, aqi
FROM rated
