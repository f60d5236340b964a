-- uses: levels
SELECT
    country, state, city, station, pollutant,
    min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours, value
FROM (
    SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (
        PARTITION BY country, state, city, station, pollutant, value ORDER BY hour
    ) AS run
    FROM (
        SELECT
            country, state, city, station, pollutant,
            date_trunc('hour', index_record_ts)::TIMESTAMP AS hour, max(value) AS value
        FROM levels
        GROUP BY ALL
    )
)
WHERE value <> 0
GROUP BY country, state, city, station, pollutant, value, run
HAVING hours >= 12
