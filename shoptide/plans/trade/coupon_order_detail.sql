-- uses: row_changes
SELECT msg_id,
    data['id'] AS id,
    data['coupon_id'] AS coupon_id,
    data['user_id'] AS user_id,
    data['order_id'] AS order_id,
    data['using_time'] AS order_time,
    ts
FROM row_changes
WHERE source_table = 'coupon_use' AND change_type = 'update'
    AND data['coupon_status'] = '1402' AND old['coupon_status'] IS NOT NULL
