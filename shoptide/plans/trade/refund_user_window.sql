-- uses: order_refund_detail, sku_snowflake
SELECT (epoch_ms(ts // 10 * 10000) + INTERVAL 8 HOUR)::VARCHAR AS stt,
    (epoch_ms(ts // 10 * 10000 + 10000) + INTERVAL 8 HOUR)::VARCHAR AS edt,
    trademark_id, trademark_name, category1_id, category1_name,
    category2_id, category2_name, category3_id, category3_name, user_id,
    count(DISTINCT order_id) AS refund_count
FROM order_refund_detail
LEFT JOIN sku_snowflake USING (sku_id)
GROUP BY ALL
