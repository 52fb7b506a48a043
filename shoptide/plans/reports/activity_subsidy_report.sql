-- uses: order_placed_detail
SELECT activity_id, activity_rule_id,
    count(DISTINCT order_id) AS order_ct,
    count(*) AS line_ct,
    coalesce(sum(split_activity_amount), 0) AS activity_amount,
    coalesce(sum(split_original_amount), 0) AS original_amount,
    activity_amount / nullif(original_amount, 0) AS subsidy_rate
FROM order_placed_detail
WHERE activity_id IS NOT NULL
GROUP BY activity_id, activity_rule_id
