SELECT
    latitude, longitude,
    count(DISTINCT (country, state, city, station)) AS places,
    count(DISTINCT (country, state, city)) AS cities,
    count(*) AS fact_rows,
    count(DISTINCT index_record_ts) FILTER (places_then > 1) AS clashing_times,
    min(index_record_ts) AS first_seen,
    max(index_record_ts) AS last_seen
FROM (
    SELECT *, count(DISTINCT (country, state, city, station))
        OVER (PARTITION BY latitude, longitude, index_record_ts) AS places_then
    FROM station_hours
)
GROUP BY ALL
HAVING places > 1
