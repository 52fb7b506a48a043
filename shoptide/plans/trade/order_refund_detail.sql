-- uses: row_changes
SELECT ri.msg_id,
    oi.msg_id AS oi_msg_id,
    ri.data['id'] AS id,
    ri.data['user_id'] AS user_id,
    ri.data['order_id'] AS order_id,
    ri.data['sku_id'] AS sku_id,
    oi.data['province_id'] AS province_id,
    ri.data['create_time'] AS create_time,
    kind.dic_code AS refund_type_code,
    kind.dic_name AS refund_type_name,
    reason.dic_code AS refund_reason_type_code,
    reason.dic_name AS refund_reason_type_name,
    ri.data['refund_reason_txt'] AS refund_reason_txt,
    TRY_CAST(regexp_extract(ri.data['refund_num'], '^-?\d+$') AS INT)::BIGINT AS refund_num,
    TRY_CAST(ri.data['refund_amount'] AS DECIMAL(16, 2)) AS refund_amount,
    ri.ts
FROM row_changes AS ri
JOIN row_changes AS oi ON oi.data['id'] = ri.data['order_id'] AND abs(oi.ts - ri.ts) <= 5
JOIN base_dic AS kind ON kind.dic_code = ri.data['refund_type']
JOIN base_dic AS reason ON reason.dic_code = ri.data['refund_reason_type']
WHERE ri.source_table = 'order_refund_info' AND ri.change_type = 'insert'
    AND oi.source_table = 'order_info' AND oi.change_type = 'update'
    AND oi.data['order_status'] = '1005' AND oi.old['order_status'] IS NOT NULL
