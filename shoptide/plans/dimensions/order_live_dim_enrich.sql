-- uses: row_changes
WITH lines AS (FROM row_changes WHERE source_table = 'order_detail' AND change_type = 'insert'),
sku_changes AS (FROM row_changes WHERE source_table = 'sku_info'),
trademark_changes AS (FROM row_changes WHERE source_table = 'base_trademark'),
with_sku AS (
    SELECT lines.msg_id,
        lines.data['id'] AS detail_id,
        lines.data['sku_id'] AS sku_id,
        CASE
            WHEN sku.msg_id IS NOT NULL THEN 'change'
            WHEN stored.id IS NOT NULL THEN 'stored'
            ELSE 'missing'
        END AS sku_origin,
        if(sku.msg_id IS NULL, stored.sku_name, sku.data['sku_name']) AS sku_name,
        TRY_CAST(if(sku.msg_id IS NULL, price, sku.data['price']) AS DECIMAL(16, 2)) AS list_price,
        if(sku.msg_id IS NULL, tm_id, sku.data['tm_id']) AS trademark_id
    FROM lines
    ASOF LEFT JOIN sku_changes AS sku
        ON sku.data['id'] = lines.data['sku_id'] AND lines.msg_id > sku.msg_id
    LEFT JOIN dim_sku_info AS stored ON stored.id = lines.data['sku_id']
)
SELECT with_sku.*, if(tm.msg_id IS NULL, tm_name, tm.data['tm_name']) AS trademark_name
FROM with_sku
ASOF LEFT JOIN trademark_changes AS tm
    ON tm.data['id'] = trademark_id AND with_sku.msg_id > tm.msg_id
LEFT JOIN dim_base_trademark AS stored ON stored.id = trademark_id
