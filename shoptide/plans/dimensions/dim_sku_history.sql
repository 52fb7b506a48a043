-- uses: row_changes
WITH states (sku_id, ts, msg_id, sku_name, price, tm_id, is_sale, is_deleted) AS (
    SELECT id, NULL, NULL, sku_name, price, tm_id, is_sale, false FROM dim_sku_info
    UNION ALL
    SELECT data['id'], ts, msg_id, data['sku_name'], data['price'], data['tm_id'], data['is_sale'],
        change_type = 'delete'
    FROM row_changes
    WHERE source_table = 'sku_info' AND data['id'] IS NOT NULL
        AND change_type IN ('insert', 'bootstrap-insert', 'update', 'delete')
),
news AS (
    SELECT *, [sku_name, price, tm_id, is_sale, is_deleted::VARCHAR] AS state
    FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY sku_id ORDER BY ts NULLS FIRST, msg_id)
)
SELECT sku_id,
    (row_number() OVER sku)::INT AS version_no,
    sku_name, price, tm_id, is_sale, is_deleted,
    ts AS valid_from,
    lead(ts) OVER sku AS valid_to
FROM news
WINDOW sku AS (PARTITION BY sku_id ORDER BY ts NULLS FIRST, msg_id)
