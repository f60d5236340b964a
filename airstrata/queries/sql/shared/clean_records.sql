SELECT *, id AS raw_id FROM records WHERE recency = 1 AND NOT bad_latitude AND NOT bad_longitude
