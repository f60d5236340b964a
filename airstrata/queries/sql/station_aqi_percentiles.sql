-- uses: scored
SELECT
    * EXCLUDE (sorted),
    sorted[(50 * scored_rows + 99) // 100] AS p50,
    sorted[(90 * scored_rows + 99) // 100] AS p90,
    sorted[(98 * scored_rows + 99) // 100] AS p98,
    sorted[-1] AS max_aqi
FROM (
    SELECT
        country, state, city, station, year(index_record_ts) AS aqi_year,
        count(*) AS scored_rows, list(aqi ORDER BY aqi) AS sorted
    FROM scored
    GROUP BY ALL
)
