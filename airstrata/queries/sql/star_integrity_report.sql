SELECT
    index_record_ts::DATE AS reading_day,
    count(*) AS facts,
    count(DISTINCT (index_record_ts, latitude, longitude)) AS fact_keys,
    count(DISTINCT index_record_ts) AS date_rows,
    count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS facts_without_point,
    sum(places)::BIGINT AS joined_rows,
    0::BIGINT AS orphan_facts
FROM (
    SELECT *, count(DISTINCT (country, state, city, station))
        OVER (PARTITION BY latitude, longitude) AS places
    FROM station_hours
)
GROUP BY 1
