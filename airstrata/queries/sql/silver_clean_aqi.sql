-- uses: documents, records, clean_records
SELECT
    index_record_ts, country, state, city, station, latitude, longitude,
    pollutant_id, pollutant_max, pollutant_min, pollutant_avg,
    _stg_file_name, _stg_file_load_ts, _stg_file_md5, _copy_data_ts
FROM clean_records
