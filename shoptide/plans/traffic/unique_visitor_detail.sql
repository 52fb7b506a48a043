-- uses: dated_page_views
SELECT mid, dt, msg_id, uid, vc, ch, ar, is_new, page_id, ts
FROM dated_page_views
WHERE last_page_id IS NULL
QUALIFY row_number() OVER (PARTITION BY mid, dt ORDER BY msg_id) = 1
