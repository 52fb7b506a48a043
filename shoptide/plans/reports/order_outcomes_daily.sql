-- uses: order_placed_detail, order_lifecycle
SELECT (epoch_ms(od_ts * 1000) + INTERVAL 8 HOUR)::DATE AS dt,
    count(DISTINCT order_id) AS placed_ct,
    coalesce(sum(split_total_amount), 0) AS placed_amount,
    count(DISTINCT order_id) FILTER (is_paid) AS paid_ct,
    coalesce(sum(split_total_amount) FILTER (is_paid), 0) AS paid_amount,
    count(DISTINCT order_id) FILTER (is_cancelled) AS cancelled_ct,
    coalesce(sum(split_total_amount) FILTER (is_cancelled), 0) AS cancelled_amount
FROM (
    SELECT *,
        order_id IN (
            SELECT data['order_id'] FROM row_changes
            WHERE source_table = 'payment_info' AND change_type = 'update'
                AND data['payment_status'] = '1602'
        ) AS is_paid,
        order_id IN (SELECT order_id FROM order_lifecycle WHERE cancelled_ts IS NOT NULL)
            AS is_cancelled
    FROM order_placed_detail
)
GROUP BY 1
