SELECT *, unnest([
    {'pollutant': 'PM25', 'value': pm25_avg},
    {'pollutant': 'PM10', 'value': pm10_avg},
    {'pollutant': 'SO2', 'value': so2_avg},
    {'pollutant': 'NO2', 'value': no2_avg},
    {'pollutant': 'NH3', 'value': nh3_avg},
    {'pollutant': 'CO', 'value': co_avg},
    {'pollutant': 'O3', 'value': o3_avg}
], recursive := true)
FROM station_hours
