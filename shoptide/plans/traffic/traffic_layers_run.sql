-- uses: keyword_window, traffic_window, home_detail_visitor_window, user_login_window
WITH details (layer, ts, measure) AS (
    SELECT 'log_page_detail', ts, during_time FROM dated_page_views
    UNION ALL SELECT 'unique_visitor_detail', ts, (is_new = '1')::INT FROM unique_visitor_detail
    UNION ALL SELECT 'bounce_detail', ts, (is_new = '1')::INT FROM bounce_detail
),
measured (layer, local_time, measure) AS (
    SELECT layer, (epoch_ms(ts) + INTERVAL 8 HOUR)::VARCHAR, measure FROM details
    UNION ALL SELECT 'keyword_window', stt, keyword_count FROM keyword_window
    UNION ALL SELECT 'traffic_window', stt, pv_ct FROM traffic_window
    UNION ALL SELECT 'user_login_window', stt, uu_ct FROM user_login_window
    UNION ALL SELECT 'home_detail_visitor_window', stt, home_uv_ct + good_detail_uv_ct
        FROM home_detail_visitor_window
)
SELECT layer, local_time::TIMESTAMP::DATE AS dt,
    count(*) AS row_count,
    coalesce(sum(measure), 0)::BIGINT AS total
FROM measured
GROUP BY ALL
