-- uses: row_changes
WITH lines AS (
    SELECT msg_id AS od_msg_id, data['id'] AS id
    FROM row_changes
    WHERE source_table = 'order_detail' AND change_type = 'insert' AND data['id'] IS NOT NULL
),
activities AS (
    SELECT msg_id AS act_msg_id, data['order_detail_id'] AS id, data['activity_id'] AS activity_id
    FROM row_changes
    WHERE source_table = 'order_detail_activity' AND change_type = 'insert'
),
provisional AS (
    SELECT od_msg_id, id, min(act_msg_id) AS first_match
    FROM lines LEFT JOIN activities USING (id)
    GROUP BY od_msg_id, id
    HAVING first_match IS NULL OR first_match > od_msg_id
),
entries (od_msg_id, act_msg_id, op, at_msg_id, id, activity_id) AS (
    SELECT od_msg_id, act_msg_id, '+', greatest(od_msg_id, act_msg_id), id, activity_id
    FROM lines JOIN activities USING (id)
    UNION ALL
    SELECT od_msg_id, NULL, '+', od_msg_id, id, NULL FROM provisional
    UNION ALL
    SELECT od_msg_id, NULL, '-', first_match, id, NULL FROM provisional
)
SELECT entries.*,
    rtrim(rtrim(strftime(epoch_ms(epoch_us(arrived_at) // 1000), '%Y-%m-%d %H:%M:%S.%g'), '0'), '.')
        || 'Z' AS row_op_ts
FROM entries
JOIN row_changes ON msg_id = at_msg_id
