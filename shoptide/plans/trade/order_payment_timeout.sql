-- uses: row_changes
WITH placed AS (
    SELECT data['id'] AS order_id,
        data['user_id'] AS user_id,
        TRY_CAST(data['order_amount'] AS DECIMAL(16, 2)) AS order_amount,
        ts AS placed_ts,
        ts + 905 AS deadline_ts
    FROM row_changes
    WHERE source_table = 'order_info' AND change_type = 'insert' AND data['id'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY data['id'] ORDER BY ts, msg_id) = 1
),
settled (order_id, ts) AS (
    SELECT data['order_id'], ts
    FROM row_changes
    WHERE source_table = 'payment_info' AND change_type = 'update'
        AND data['payment_status'] = '1602'
    UNION ALL
    SELECT data['id'], ts
    FROM row_changes
    WHERE source_table = 'order_info' AND change_type = 'update'
        AND data['order_status'] = '1003' AND old['order_status'] IS NOT NULL
)
SELECT placed.*
FROM placed
ANTI JOIN settled ON settled.order_id = placed.order_id AND ts BETWEEN placed_ts AND deadline_ts
