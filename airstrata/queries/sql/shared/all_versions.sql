SELECT *, NULL::TIMESTAMP AS restated_at FROM station_hours
UNION ALL
SELECT * FROM restated_hours
