-- uses: unrated=given_hours, rated
SELECT
    index_record_ts,
    year(index_record_ts) AS aqi_year, month(index_record_ts) AS aqi_month,
    quarter(index_record_ts) AS aqi_quarter, day(index_record_ts) AS aqi_day,
    hour(index_record_ts) AS aqi_hour,
    country, state, city, station, latitude, longitude,
    pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg, prominent_pollutant, aqi
FROM rated
