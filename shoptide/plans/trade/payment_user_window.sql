-- uses: payment_times
WITH days AS (
    SELECT user_id, time_bucket(INTERVAL 10 SECOND, min(local_time)) AS start
    FROM payment_times
    GROUP BY user_id, local_time::DATE
)
SELECT start::VARCHAR AS stt,
    (start + INTERVAL 10 SECOND)::VARCHAR AS edt,
    count(*) AS payment_suc_unique_user_count,
    count(*) FILTER (start = first_start) AS payment_suc_new_user_count
FROM (SELECT *, min(start) OVER (PARTITION BY user_id) AS first_start FROM days)
GROUP BY start
