SELECT * FROM station_hours
