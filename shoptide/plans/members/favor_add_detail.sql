-- uses: row_changes
SELECT msg_id,
    data['id'] AS id,
    data['user_id'] AS user_id,
    data['sku_id'] AS sku_id,
    data['create_time'] AS create_time,
    ts
FROM row_changes
WHERE source_table = 'favor_info' AND change_type = 'insert'
