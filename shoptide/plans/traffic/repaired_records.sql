-- uses: log_records
SELECT *, if(sent_is_new = '1' AND dt <> first_visit_dt, '0', sent_is_new) AS is_new
FROM (
    SELECT *,
        first_value(if(sent_is_new = '1', dt, dt - 1))
            OVER (PARTITION BY mid ORDER BY msg_id) AS first_visit_dt
    FROM log_records
)
