-- uses: row_changes
SELECT data['id'] AS order_id, data['user_id'] AS user_id, ts, dt,
    TRY_CAST(data['order_amount'] AS DECIMAL(16, 2)) AS order_amount
FROM row_changes
WHERE source_table = 'order_info' AND change_type = 'insert' AND data['id'] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY data['id'] ORDER BY ts, msg_id) = 1
