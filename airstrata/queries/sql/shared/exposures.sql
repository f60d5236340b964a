WITH hourly AS (
    SELECT
        country, state, city, station,
        date_trunc('hour', index_record_ts)::TIMESTAMP AS hour_start,
        nullif(greatest(max(COLUMNS('_avg$')), 0), 0)
    FROM station_hours
    GROUP BY ALL
)
SELECT
    country, state, city, station, hour_start,
    if(count(pm25) OVER long >= 16, round(avg(pm25) OVER long), 0)::BIGINT AS pm25_avg,
    if(count(pm10) OVER long >= 16, round(avg(pm10) OVER long), 0)::BIGINT AS pm10_avg,
    if(count(so2) OVER long >= 16, round(avg(so2) OVER long), 0)::BIGINT AS so2_avg,
    if(count(no2) OVER long >= 16, round(avg(no2) OVER long), 0)::BIGINT AS no2_avg,
    if(count(nh3) OVER long >= 16, round(avg(nh3) OVER long), 0)::BIGINT AS nh3_avg,
    if(count(co) OVER short >= 6, round(avg(co) OVER short), 0)::BIGINT AS co_avg,
    if(count(o3) OVER short >= 6, round(avg(o3) OVER short), 0)::BIGINT AS o3_avg
FROM hourly AS h(country, state, city, station, hour_start, pm25, pm10, so2, no2, nh3, co, o3)
WINDOW
    long AS (
        PARTITION BY country, state, city, station
        ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING
    ),
    short AS (
        PARTITION BY country, state, city, station
        ORDER BY hour_start RANGE INTERVAL 7 HOURS PRECEDING
    )
