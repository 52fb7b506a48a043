-- uses: unique_visitor_detail, bounce_detail
SELECT stt, edt, vc, ch, ar, is_new,
    count(*) FILTER (msg_id IN (SELECT msg_id FROM unique_visitor_detail)) AS uv_ct,
    count(*) FILTER (last_page_id IS NULL) AS sv_ct,
    count(*) AS pv_ct,
    coalesce(sum(during_time), 0)::BIGINT AS dur_sum,
    count(*) FILTER (msg_id IN (SELECT msg_id FROM bounce_detail)) AS uj_ct
FROM dated_page_views
GROUP BY stt, edt, vc, ch, ar, is_new
