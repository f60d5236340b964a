-- uses: readings
SELECT
    index_record_ts::DATE AS reading_day, check_name,
    count(*) AS readings, count(*) FILTER (fails) AS failing
FROM (
    SELECT *, unnest([
        {'check_name': 'unknown_pollutant', 'fails': NOT is_known},
        {'check_name': 'missing_average', 'fails': coalesce(pollutant_avg, 'NA') = 'NA'},
        {'check_name': 'bad_average', 'fails': pollutant_avg <> 'NA' AND avg_number IS NULL},
        {'check_name': 'negative_average', 'fails': avg_number < 0},
        {'check_name': 'bad_range', 'fails': min_number + max_number IS NOT NULL
            AND (avg_number < min_number OR avg_number > max_number)},
        {'check_name': 'missing_location',
            'fails': country || state || city || station || latitude || longitude IS NULL},
        {'check_name': 'repeated_reading', 'fails': copy > 1}
    ], recursive := true)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY
            index_record_ts, country, state, city, station, latitude, longitude, pollutant_id
        ) AS copy
        FROM readings
    )
)
GROUP BY 1, 2
