WITH points AS (
    SELECT DISTINCT latitude, longitude FROM station_hours
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
    SELECT
        a.*, b.latitude AS neighbour_latitude, b.longitude AS neighbour_longitude,
        2 * 6371 * asin(sqrt(
            pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
        )) AS distance_km
    FROM points AS a
    JOIN points AS b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
    WHERE a.latitude <> b.latitude OR a.longitude <> b.longitude
)
SELECT
    latitude, longitude,
    row_number() OVER (
        PARTITION BY latitude, longitude ORDER BY distance_km, neighbour_latitude, neighbour_longitude
    ) AS neighbour_rank,
    neighbour_latitude, neighbour_longitude, distance_km
FROM pairs
WHERE distance_km <= 50
QUALIFY neighbour_rank <= 3
