-- uses: first_orders, payout_changes, order_lifecycle, user_register_detail, login_days
SELECT user_id,
    (SELECT min((epoch_ms(ts * 1000) + INTERVAL 8 HOUR)::DATE) FROM user_register_detail
        WHERE user_id = u.user_id) AS register_dt,
    (SELECT max(dt) FROM login_days WHERE uid = u.user_id) AS last_login_dt,
    (SELECT count(*) FROM login_days WHERE uid = u.user_id) AS login_days,
    (SELECT min(dt) FROM first_orders WHERE user_id = u.user_id) AS first_order_dt,
    (SELECT max(dt) FROM first_orders WHERE user_id = u.user_id) AS last_order_dt,
    (SELECT count(*) FROM first_orders WHERE user_id = u.user_id) AS order_ct,
    (SELECT coalesce(sum(order_amount), 0) FROM first_orders JOIN order_lifecycle USING (order_id)
        WHERE user_id = u.user_id AND paid_ts IS NOT NULL) AS paid_amount,
    (SELECT coalesce(sum(total_amount), 0)
        FROM first_orders JOIN (
            FROM payout_changes WHERE id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts, msg_id) = 1
        ) USING (order_id)
        WHERE user_id = u.user_id) AS refund_amount
FROM (
    SELECT user_id FROM first_orders
    UNION SELECT user_id FROM user_register_detail
    UNION SELECT uid FROM login_days
) AS u
WHERE user_id IS NOT NULL
