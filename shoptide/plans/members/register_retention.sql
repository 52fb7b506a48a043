-- uses: registration_times, login_days
WITH cohorts AS (
    SELECT user_id, min(local_time)::DATE AS cohort_dt
    FROM registration_times
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT cohort_dt, day_offset,
    count(*) AS cohort_size,
    count(uid) AS retained_ct,
    count(uid) / count(*) AS retention_rate
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS day_offset FROM cohorts)
LEFT JOIN login_days ON uid = user_id AND dt = cohort_dt + day_offset
GROUP BY ALL
