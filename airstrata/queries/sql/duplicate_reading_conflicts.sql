-- uses: readings
SELECT
    index_record_ts, country, state, city, station, latitude, longitude, pollutant_id,
    count(*) AS readings,
    count(DISTINCT pollutant_avg) AS texts,
    max(pollutant_avg) AS text_choice,
    max(avg_number)::DOUBLE AS number_choice,
    max(avg_number) IS NOT NULL
        AND coalesce(arg_max_null(avg_number, pollutant_avg) < max(avg_number), true) AS misleading
FROM readings
GROUP BY ALL
HAVING texts > 1
