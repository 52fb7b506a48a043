-- uses: row_changes
SELECT msg_id, data['id'] AS user_id, data['create_time'] AS create_time, ts
FROM row_changes
WHERE source_table = 'user_info' AND change_type = 'insert'
