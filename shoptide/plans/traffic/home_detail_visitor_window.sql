-- uses: dated_page_views
SELECT stt, edt,
    count(*) FILTER (page_id = 'home') AS home_uv_ct,
    count(*) FILTER (page_id = 'good_detail') AS good_detail_uv_ct
FROM (
    SELECT page_id, min(stt) AS stt, min(edt) AS edt
    FROM dated_page_views
    WHERE page_id IN ('home', 'good_detail')
    GROUP BY mid, dt, page_id
)
GROUP BY ALL
