-- uses: dated_page_views
SELECT uid, dt, min(ts) AS ts, min(stt) AS stt, min(edt) AS edt
FROM dated_page_views
WHERE uid IS NOT NULL AND coalesce(last_page_id, 'login') = 'login'
GROUP BY uid, dt
