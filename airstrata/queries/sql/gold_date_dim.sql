SELECT DISTINCT
    epoch_us(index_record_ts) AS date_id,
    index_record_ts AS measurement_time,
    year(index_record_ts) AS aqi_year, month(index_record_ts) AS aqi_month,
    quarter(index_record_ts) AS aqi_quarter, day(index_record_ts) AS aqi_day,
    hour(index_record_ts) + 1 AS aqi_hour
FROM station_hours
