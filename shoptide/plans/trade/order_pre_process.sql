-- uses: row_changes
WITH od AS (
    SELECT *,
        TRY_CAST(data['order_price'] AS DECIMAL(16, 2)) AS order_price,
        TRY_CAST(regexp_extract(data['sku_num'], '^-?\d+$') AS INT)::BIGINT AS sku_num
    FROM row_changes
    WHERE source_table = 'order_detail' AND change_type = 'insert'
),
oi AS (FROM row_changes WHERE source_table = 'order_info' AND change_type IN ('insert', 'update')),
act AS (FROM row_changes WHERE source_table = 'order_detail_activity' AND change_type = 'insert'),
cou AS (FROM row_changes WHERE source_table = 'order_detail_coupon' AND change_type = 'insert')
SELECT od.msg_id AS od_msg_id,
    oi.msg_id AS oi_msg_id,
    act.msg_id AS act_msg_id,
    cou.msg_id AS cou_msg_id,
    od.data['id'] AS id,
    od.data['order_id'] AS order_id,
    od.data['sku_id'] AS sku_id,
    od.data['sku_name'] AS sku_name,
    order_price,
    sku_num,
    od.data['create_time'] AS create_time,
    dic_name AS source_type,
    od.data['source_id'] AS source_id,
    TRY_CAST(od.data['split_total_amount'] AS DECIMAL(16, 2)) AS split_total_amount,
    TRY_CAST(od.data['split_activity_amount'] AS DECIMAL(16, 2)) AS split_activity_amount,
    TRY_CAST(od.data['split_coupon_amount'] AS DECIMAL(16, 2)) AS split_coupon_amount,
    order_price::DECIMAL(38, 2) * sku_num AS split_original_amount,
    od.ts AS od_ts,
    oi.data['order_status'] AS order_status,
    oi.data['user_id'] AS user_id,
    oi.data['operate_time'] AS operate_time,
    oi.data['province_id'] AS province_id,
    oi.change_type,
    oi.old['order_status'] AS old_order_status,
    oi.ts AS oi_ts,
    act.data['activity_id'] AS activity_id,
    act.data['activity_rule_id'] AS activity_rule_id,
    cou.data['coupon_id'] AS coupon_id,
    cou.data['coupon_use_id'] AS coupon_use_id
FROM od
JOIN base_dic ON dic_code = od.data['source_type']
JOIN oi ON oi.data['id'] = od.data['order_id'] AND abs(oi.ts - od.ts) <= 905
LEFT JOIN act ON act.data['order_detail_id'] = od.data['id'] AND abs(act.ts - od.ts) <= 905
LEFT JOIN cou ON cou.data['order_detail_id'] = od.data['id'] AND abs(cou.ts - od.ts) <= 905
