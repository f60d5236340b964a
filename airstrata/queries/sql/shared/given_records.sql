SELECT *, NULL::BIGINT AS raw_id FROM pollutant_readings
