SELECT
    *,
    replace(state, '_', ' ') AS spaced_state,
    coalesce(pollutant_id IN ('PM2.5', 'PM10', 'SO2', 'NO2', 'NH3', 'CO', 'OZONE'), false) AS is_known,
    CASE WHEN regexp_full_match(pollutant_min, '-?[0-9]{1,9}([.][0-9]+)?')
        THEN pollutant_min::DECIMAL(38, 20) END AS min_number,
    CASE WHEN regexp_full_match(pollutant_avg, '-?[0-9]{1,9}([.][0-9]+)?')
        THEN pollutant_avg::DECIMAL(38, 20) END AS avg_number,
    CASE WHEN regexp_full_match(pollutant_max, '-?[0-9]{1,9}([.][0-9]+)?')
        THEN pollutant_max::DECIMAL(38, 20) END AS max_number
FROM pollutant_readings
