-- uses: row_changes
SELECT msg_id,
    data['id'] AS id,
    data['coupon_id'] AS coupon_id,
    data['user_id'] AS user_id,
    data['order_id'] AS order_id,
    data['used_time'] AS payment_time,
    ts
FROM row_changes
WHERE source_table = 'coupon_use' AND change_type = 'update' AND data['used_time'] IS NOT NULL
