-- uses: dated_page_views
SELECT stt, edt,
    count(*) FILTER (mark IS NULL OR mark < window_end) AS on_time_ct,
    count(*) FILTER (mark >= window_end AND mark < window_end + 2000) AS grace_ct,
    count(*) FILTER (mark >= window_end + 2000) AS dropped_ct
FROM (
    SELECT stt, edt, ts // 10000 * 10000 + 10000 AS window_end, max(ts) OVER earlier - 15000 AS mark
    FROM dated_page_views
    WINDOW earlier AS (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY ALL
