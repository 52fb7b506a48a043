-- uses: coupon_get_detail, coupon_order_detail, coupon_pay_detail, order_placed_detail
SELECT coupon_id,
    count(DISTINCT collected) AS get_ct,
    count(DISTINCT applied) AS order_ct,
    count(DISTINCT spent) AS pay_ct,
    coalesce(sum(split_coupon_amount), 0) AS coupon_amount,
    coalesce(sum(split_original_amount), 0) AS original_amount,
    coupon_amount / nullif(original_amount, 0) AS subsidy_rate
FROM (
    SELECT coupon_id, id AS collected FROM coupon_get_detail
    UNION ALL BY NAME SELECT coupon_id, id AS applied FROM coupon_order_detail
    UNION ALL BY NAME SELECT coupon_id, id AS spent FROM coupon_pay_detail
    UNION ALL BY NAME
    SELECT coupon_id, split_coupon_amount, split_original_amount FROM order_placed_detail
)
WHERE coupon_id IS NOT NULL
GROUP BY coupon_id
