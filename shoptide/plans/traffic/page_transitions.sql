-- uses: dated_page_views
SELECT dt, last_page_id, page_id,
    count(*) AS view_ct,
    count(DISTINCT mid) AS visitor_ct,
    count(*) / sum(count(*)) OVER (PARTITION BY dt, last_page_id) AS share
FROM dated_page_views
GROUP BY dt, last_page_id, page_id
