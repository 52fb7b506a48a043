-- uses: order_placed_detail, sku_snowflake
WITH totals AS (
    SELECT epoch_ms(od_ts // 10 * 10000) + INTERVAL 8 HOUR AS start,
        sku_id,
        min(sku_name) AS line_name,
        coalesce(sum(split_original_amount), 0) AS original_amount,
        coalesce(sum(split_activity_amount), 0) AS activity_amount,
        coalesce(sum(split_coupon_amount), 0) AS coupon_amount,
        coalesce(sum(split_total_amount), 0) AS order_amount
    FROM order_placed_detail
    WHERE user_id IS NOT NULL AND source_type IS NOT NULL
    GROUP BY ALL
)
SELECT start::VARCHAR AS stt,
    (start + INTERVAL 10 SECOND)::VARCHAR AS edt,
    trademark_id, trademark_name, category1_id, category1_name,
    category2_id, category2_name, category3_id, category3_name,
    totals.sku_id,
    if(sku.sku_id IS NULL, line_name, sku.sku_name) AS sku_name,
    spu_id, spu_name, original_amount, activity_amount, coupon_amount, order_amount
FROM totals
LEFT JOIN sku_snowflake AS sku ON sku.sku_id = totals.sku_id
