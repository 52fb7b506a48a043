-- uses: dated_page_views
SELECT msg_id, mid, uid, vc, ch, ar, is_new, page_id, ts
FROM dated_page_views
WINDOW device AS (PARTITION BY mid ORDER BY ts, msg_id)
QUALIFY last_page_id IS NULL
    AND (lead(last_page_id) OVER device IS NULL OR lead(ts) OVER device - ts >= 15000)
