-- uses: order_placed_detail, order_refund_detail
WITH trade (is_sale, ts, sku_id, order_id, user_id, amount) AS (
    SELECT true, od_ts, sku_id, order_id, user_id, split_total_amount FROM order_placed_detail
    UNION ALL
    SELECT false, ts, sku_id, order_id, user_id, NULL FROM order_refund_detail
)
SELECT (epoch_ms(ts * 1000) + INTERVAL 8 HOUR)::DATE AS dt,
    tm_id AS trademark_id,
    tm_name AS trademark_name,
    count(DISTINCT order_id) FILTER (trade.is_sale) AS order_ct,
    count(DISTINCT user_id) FILTER (trade.is_sale) AS buyer_ct,
    coalesce(sum(amount), 0) AS order_amount,
    count(DISTINCT order_id) FILTER (NOT trade.is_sale) AS refund_order_ct,
    count(DISTINCT user_id) FILTER (NOT trade.is_sale) AS refund_user_ct
FROM trade
LEFT JOIN dim_sku_info AS sku ON sku.id = sku_id
LEFT JOIN dim_base_trademark AS trademark ON trademark.id = tm_id
GROUP BY ALL
