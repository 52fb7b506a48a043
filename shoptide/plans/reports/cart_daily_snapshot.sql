-- uses: row_changes
WITH carts AS (
    FROM row_changes
    WHERE source_table = 'cart_info' AND data['id'] IS NOT NULL
        AND change_type IN ('insert', 'bootstrap-insert', 'update', 'delete')
)
SELECT day AS dt, data['sku_id'] AS sku_id,
    count(*) AS entry_ct,
    count(DISTINCT data['user_id']) AS user_ct,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(TRY_CAST(data['cart_price'] AS DECIMAL(16, 2))::DECIMAL(28, 2) * quantity), 0)
        AS cart_amount
FROM (
    SELECT *, TRY_CAST(regexp_extract(data['sku_num'], '^-?\d+$') AS INT) AS quantity
    FROM carts JOIN (SELECT DISTINCT dt AS day FROM carts) ON dt <= day
    QUALIFY row_number() OVER (PARTITION BY day, data['id'] ORDER BY ts DESC, msg_id DESC) = 1
)
WHERE change_type <> 'delete' AND data['is_ordered'] IS DISTINCT FROM '1'
GROUP BY 1, 2
