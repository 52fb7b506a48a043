-- uses: row_changes
SELECT msg_id, source_table, change_type, data['id'] AS row_id, ts, dt
FROM row_changes
QUALIFY msg_id = min(msg_id) OVER (PARTITION BY payload)
