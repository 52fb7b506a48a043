-- uses: row_changes
SELECT msg_id, ts, data['id'] AS id, data['order_id'] AS order_id, data['sku_id'] AS sku_id,
    TRY_CAST(data['total_amount'] AS DECIMAL(16, 2)) AS total_amount
FROM row_changes
WHERE source_table = 'refund_payment' AND change_type = 'update'
    AND data['refund_status'] = '0702' AND old['refund_status'] IS NOT NULL
