-- uses: readings
SELECT
    index_record_ts, country, state, city, station, pollutant_id,
    if(coalesce(pollutant_min, 'NA') = 'NA', 0, round(min_number))::BIGINT AS min_value,
    if(coalesce(pollutant_avg, 'NA') = 'NA', 0, round(avg_number))::BIGINT AS avg_value,
    if(coalesce(pollutant_max, 'NA') = 'NA', 0, round(max_number))::BIGINT AS max_value,
    3 - list_count([min_value, avg_value, max_value]) AS errors
FROM readings
