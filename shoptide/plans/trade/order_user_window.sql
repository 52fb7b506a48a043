-- uses: order_placed_detail
WITH days AS (
    SELECT user_id, time_bucket(INTERVAL 10 SECOND, min(local_time)) AS start
    FROM (SELECT *, epoch_ms(od_ts * 1000) + INTERVAL 8 HOUR AS local_time FROM order_placed_detail)
    WHERE user_id IS NOT NULL
    GROUP BY user_id, local_time::DATE
)
SELECT start::VARCHAR AS stt,
    (start + INTERVAL 10 SECOND)::VARCHAR AS edt,
    count(*) AS order_unique_user_count,
    count(*) FILTER (start = first_start) AS order_new_user_count
FROM (SELECT *, min(start) OVER (PARTITION BY user_id) AS first_start FROM days)
GROUP BY start
