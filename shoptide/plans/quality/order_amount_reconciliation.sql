-- uses: row_changes
WITH latest AS (
    SELECT source_table, data
    FROM row_changes
    WHERE change_type = 'insert' AND data['id'] IS NOT NULL
    QUALIFY msg_id = max(msg_id) OVER (PARTITION BY source_table, data['id'])
),
headers AS (
    SELECT data['id'] AS order_id, TRY_CAST(data['order_amount'] AS DECIMAL(16, 2)) AS header_amount
    FROM latest
    WHERE source_table = 'order_info'
),
lines AS (
    SELECT data['order_id'] AS order_id,
        count(*) AS all_ct,
        count(amount) AS readable_ct,
        sum(amount) AS total
    FROM (SELECT *, TRY_CAST(data['split_total_amount'] AS DECIMAL(16, 2)) AS amount FROM latest)
    WHERE source_table = 'order_detail' AND data['order_id'] IS NOT NULL
    GROUP BY ALL
)
SELECT order_id,
    CASE
        WHEN headers.order_id IS NULL THEN 'no_header'
        WHEN lines.order_id IS NULL THEN 'no_lines'
        WHEN header_amount IS NULL OR readable_ct < all_ct THEN 'unreadable'
        WHEN header_amount <> total THEN 'mismatch'
    END AS problem,
    header_amount,
    coalesce(all_ct, 0) AS line_ct,
    coalesce(total, 0) AS line_amount
FROM headers FULL JOIN lines USING (order_id)
WHERE problem IS NOT NULL
