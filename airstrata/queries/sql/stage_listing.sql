SELECT
    file_name, last_modified, octet_length(content) AS size_bytes, md5(content) AS md5,
    count(*) OVER (PARTITION BY content) AS copies,
    row_number() OVER (PARTITION BY content ORDER BY last_modified, file_name) = 1 AS is_first_copy
FROM stage_files
