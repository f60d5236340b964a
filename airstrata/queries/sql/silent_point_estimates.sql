-- uses: scored, neighbours
WITH measured AS (
    SELECT latitude, longitude, hour_start, max(aqi) AS aqi FROM scored GROUP BY ALL
),
lives AS (
    SELECT
        latitude, longitude,
        date_trunc('hour', min(index_record_ts)) AS opened, max(index_record_ts) AS closed
    FROM station_hours
    GROUP BY ALL
)
SELECT
    n.latitude, n.longitude, m.hour_start,
    count(*) AS neighbours,
    min(distance_km) AS nearest_km,
    weighted_avg(m.aqi, 1 / greatest(distance_km, 0.1) ** 2) AS estimated_aqi
FROM neighbours AS n
JOIN lives USING (latitude, longitude)
JOIN measured AS m ON m.latitude = n.neighbour_latitude AND m.longitude = n.neighbour_longitude
WHERE m.hour_start BETWEEN opened AND closed
    AND NOT EXISTS (
        SELECT 1 FROM measured AS own
        WHERE own.latitude = n.latitude AND own.longitude = n.longitude
            AND own.hour_start = m.hour_start
    )
GROUP BY ALL
