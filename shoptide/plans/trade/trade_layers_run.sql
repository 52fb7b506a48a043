-- uses: order_cancel_detail, sku_order_window, order_user_window, payment_user_window
WITH details (layer, od_ts, measure) AS (
    SELECT 'order_pre_process', od_ts, split_total_amount FROM order_pre_process
    UNION ALL SELECT 'order_placed_detail', od_ts, split_total_amount FROM order_placed_detail
    UNION ALL SELECT 'order_cancel_detail', od_ts, split_total_amount FROM order_cancel_detail
    UNION ALL SELECT 'payment_success_detail', od_ts, split_total_amount FROM payment_success_detail
),
measured (layer, local_time, measure) AS (
    SELECT layer, (epoch_ms(od_ts * 1000) + INTERVAL 8 HOUR)::VARCHAR, measure FROM details
    UNION ALL SELECT 'sku_order_window', stt, order_amount FROM sku_order_window
    UNION ALL SELECT 'order_user_window', stt, order_unique_user_count FROM order_user_window
    UNION ALL SELECT 'payment_user_window', stt, payment_suc_unique_user_count
        FROM payment_user_window
)
SELECT layer, local_time::TIMESTAMP::DATE AS dt,
    count(*) AS row_count,
    coalesce(sum(measure), 0) AS total
FROM measured
GROUP BY ALL
