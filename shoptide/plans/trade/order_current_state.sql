-- uses: row_changes
SELECT data['id'] AS id,
    data['user_id'] AS user_id,
    data['province_id'] AS province_id,
    data['order_status'] AS order_status,
    TRY_CAST(data['order_amount'] AS DECIMAL(16, 2)) AS order_amount,
    data['create_time'] AS create_time,
    data['operate_time'] AS operate_time,
    msg_id, ts
FROM row_changes
WHERE source_table = 'order_info' AND data['id'] IS NOT NULL
    AND change_type IN ('insert', 'bootstrap-insert', 'update', 'delete')
QUALIFY row_number() OVER (PARTITION BY data['id'] ORDER BY ts DESC, msg_id DESC) = 1
    AND change_type <> 'delete'
