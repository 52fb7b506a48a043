SELECT sku.id AS sku_id, sku_name, spu_id, spu_name,
    sku.tm_id AS trademark_id, tm_name AS trademark_name,
    category1_id, c1.name AS category1_name,
    category2_id, c2.name AS category2_name,
    sku.category3_id, c3.name AS category3_name,
    spu.id IS NOT NULL AND tm.id IS NOT NULL AND c1.id IS NOT NULL AS is_complete
FROM dim_sku_info AS sku
LEFT JOIN dim_spu_info AS spu ON spu.id = sku.spu_id
LEFT JOIN dim_base_trademark AS tm ON tm.id = sku.tm_id
LEFT JOIN dim_base_category3 AS c3 ON c3.id = sku.category3_id
LEFT JOIN dim_base_category2 AS c2 ON c2.id = c3.category2_id
LEFT JOIN dim_base_category1 AS c1 ON c1.id = c2.category1_id
