-- uses: repaired_records
SELECT mid, first_visit_dt,
    max(dt) AS last_visit_dt,
    count(*) AS record_ct,
    count(*) FILTER (is_new <> sent_is_new) AS repaired_ct
FROM repaired_records
GROUP BY ALL
