SELECT id,
    unnest([
        'id', 'spuId', 'price', 'skuName', 'skuDesc',
        'weight', 'tmId', 'category3Id', 'isSale', 'createTime'
    ]) AS property_name,
    unnest([
        id, spu_id, price, sku_name, sku_desc, weight, tm_id, category3_id, is_sale, create_time
    ]) AS property_value
FROM dim_sku_info
WHERE tm_id = '1' AND is_sale = '1'
