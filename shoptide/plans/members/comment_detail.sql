-- uses: row_changes
SELECT msg_id,
    data['id'] AS id,
    data['user_id'] AS user_id,
    data['sku_id'] AS sku_id,
    data['order_id'] AS order_id,
    data['create_time'] AS create_time,
    dic_code AS appraise_code,
    dic_name AS appraise_name,
    ts
FROM row_changes
JOIN base_dic ON dic_code = data['appraise']
WHERE source_table = 'comment_info' AND change_type = 'insert'
