-- uses: log_records
SELECT dt, vc,
    count(DISTINCT mid) AS device_ct,
    count(*) FILTER (is_launch) AS launch_ct,
    count(doc ->> 'err') AS error_ct,
    (device_ct - count(DISTINCT mid) FILTER ((doc ->> 'err') IS NOT NULL)) / device_ct
        AS error_free_share,
    avg(TRY_CAST(regexp_extract(doc ->> '$.start.loading_time', '^-?\d+$') AS INT))
        AS mean_loading_ms
FROM log_records
GROUP BY dt, vc
