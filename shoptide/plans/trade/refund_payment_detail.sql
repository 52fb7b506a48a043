-- uses: row_changes
SELECT rp.msg_id,
    oi.msg_id AS oi_msg_id,
    ri.msg_id AS ri_msg_id,
    rp.data['id'] AS id,
    oi.data['user_id'] AS user_id,
    rp.data['order_id'] AS order_id,
    rp.data['sku_id'] AS sku_id,
    oi.data['province_id'] AS province_id,
    dic_code AS payment_type_code,
    dic_name AS payment_type_name,
    rp.data['callback_time'] AS callback_time,
    TRY_CAST(regexp_extract(ri.data['refund_num'], '^-?\d+$') AS INT)::BIGINT AS refund_num,
    TRY_CAST(rp.data['total_amount'] AS DECIMAL(16, 2)) AS refund_amount,
    rp.ts
FROM row_changes AS rp
JOIN row_changes AS oi ON oi.data['id'] = rp.data['order_id'] AND abs(oi.ts - rp.ts) <= 2
JOIN row_changes AS ri ON ri.data['order_id'] = rp.data['order_id']
    AND ri.data['sku_id'] = rp.data['sku_id'] AND abs(ri.ts - rp.ts) <= 2
JOIN base_dic ON dic_code = rp.data['payment_type']
WHERE rp.source_table = 'refund_payment' AND rp.change_type = 'update'
    AND rp.data['refund_status'] = '0702' AND rp.old['refund_status'] IS NOT NULL
    AND oi.source_table = 'order_info' AND oi.change_type = 'update'
    AND oi.data['order_status'] = '1006' AND oi.old['order_status'] IS NOT NULL
    AND ri.source_table = 'order_refund_info' AND ri.change_type = 'update'
    AND ri.data['refund_status'] = '1005' AND ri.old['refund_status'] IS NOT NULL
