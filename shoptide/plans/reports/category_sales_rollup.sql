-- uses: sku_order_window
SELECT *, (activity_amount + coupon_amount) / nullif(original_amount, 0) AS subsidy_rate
FROM (
    SELECT dt,
        (3 - bit_count(grouping(category1_id, category2_id, category3_id)))::INT AS depth,
        category1_id, category2_id, category3_id,
        count(DISTINCT sku_id) AS sku_ct,
        sum(original_amount) AS original_amount,
        sum(activity_amount) AS activity_amount,
        sum(coupon_amount) AS coupon_amount,
        sum(order_amount) AS order_amount
    FROM (SELECT *, stt::TIMESTAMP::DATE AS dt FROM sku_order_window)
    GROUP BY dt, ROLLUP (category1_id, category2_id, category3_id)
)
