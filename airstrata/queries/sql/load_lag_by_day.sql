SELECT
    index_record_ts::DATE AS reading_day,
    count(*) AS reading_times,
    count(*) - count(lag) AS without_lag,
    count(*) FILTER (lag > 7200) AS over_target,
    count(*) FILTER (loads > 1) AS resent_times,
    (list(lag ORDER BY lag) FILTER (lag IS NOT NULL))[(count(lag) + 1) // 2] AS median_lag_seconds,
    max(lag) AS max_lag_seconds
FROM (
    SELECT
        index_record_ts, count(*) AS loads,
        date_sub('second', index_record_ts, min(_copy_data_ts)) AS lag
    FROM raw_aqi
    GROUP BY index_record_ts
)
GROUP BY 1
