-- uses: dated_page_views, cart_add_detail, order_placed_detail, payment_times
WITH steps (stage, user_id, ts) AS (
    SELECT page_id, uid, ts FROM dated_page_views WHERE page_id IN ('home', 'good_detail')
    UNION ALL SELECT 'cart', user_id, ts * 1000 FROM cart_add_detail
    UNION ALL SELECT 'order', user_id, od_ts * 1000 FROM order_placed_detail
    UNION ALL SELECT 'pay', user_id, epoch_ms(local_time - INTERVAL 8 HOUR) FROM payment_times
)
SELECT dt,
    count(*) FILTER ('home' IN stages) AS home_users,
    count(*) FILTER ('good_detail' IN stages) AS detail_users,
    count(*) FILTER ('cart' IN stages) AS cart_users,
    count(*) FILTER ('order' IN stages) AS order_users,
    count(*) FILTER ('pay' IN stages) AS pay_users,
    count(*) FILTER (len(stages) = 5) AS all_stage_users
FROM (
    SELECT (epoch_ms(ts) + INTERVAL 8 HOUR)::DATE AS dt, user_id, list(DISTINCT stage) AS stages
    FROM steps
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY dt
