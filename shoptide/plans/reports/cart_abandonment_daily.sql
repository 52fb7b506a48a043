-- uses: cart_add_detail, order_placed_detail
SELECT (epoch_ms(ts * 1000) + INTERVAL 8 HOUR)::DATE AS dt,
    source_type,
    count(*) AS add_ct,
    count(*) FILTER (NOT is_ordered AND is_over) AS abandoned_ct,
    count(*) FILTER (NOT is_ordered AND NOT is_over) AS waiting_ct,
    abandoned_ct / nullif(add_ct - waiting_ct, 0) AS abandonment_rate
FROM (
    SELECT ts, source_type,
        EXISTS (
            FROM order_placed_detail AS line
            WHERE line.user_id = cart.user_id AND line.sku_id = cart.sku_id
                AND line.od_ts BETWEEN cart.ts AND cart.ts + 86400
        ) AS is_ordered,
        ts + 86400 < (
            SELECT max(ts)
            FROM (
                SELECT user_id, sku_id, ts FROM cart_add_detail
                UNION ALL SELECT user_id, sku_id, od_ts FROM order_placed_detail
            )
            WHERE user_id IS NOT NULL AND sku_id IS NOT NULL
        ) AS is_over
    FROM cart_add_detail AS cart
    WHERE user_id IS NOT NULL AND sku_id IS NOT NULL
)
GROUP BY 1, 2
