-- uses: row_changes
SELECT msg_id,
    data['id'] AS id,
    data['user_id'] AS user_id,
    data['sku_id'] AS sku_id,
    TRY_CAST(data['cart_price'] AS DECIMAL(16, 2)) AS cart_price,
    if(change_type = 'insert', quantity, quantity - old_quantity) AS sku_num,
    data['sku_name'] AS sku_name,
    data['is_checked'] AS is_checked,
    data['create_time'] AS create_time,
    data['operate_time'] AS operate_time,
    data['is_ordered'] AS is_ordered,
    data['order_time'] AS order_time,
    data['source_type'] AS source_type,
    dic_name,
    data['source_id'] AS source_id,
    ts
FROM (
    SELECT *,
        TRY_CAST(regexp_extract(data['sku_num'], '^-?\d+$') AS INT)::BIGINT AS quantity,
        TRY_CAST(regexp_extract(old['sku_num'], '^-?\d+$') AS INT)::BIGINT AS old_quantity
    FROM row_changes
    WHERE source_table = 'cart_info'
)
JOIN base_dic ON dic_code = data['source_type']
WHERE change_type = 'insert' OR (change_type = 'update' AND quantity > old_quantity)
