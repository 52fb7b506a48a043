-- uses: row_changes
WITH checked (source_table, field_name, lookup) AS (
    VALUES ('cart_info', 'source_type', 'code'),
        ('order_detail', 'source_type', 'code'),
        ('payment_info', 'payment_type', 'code'),
        ('refund_payment', 'payment_type', 'code'),
        ('order_refund_info', 'refund_type', 'code'),
        ('order_refund_info', 'refund_reason_type', 'code'),
        ('comment_info', 'appraise', 'code'),
        ('order_detail', 'sku_id', 'sku'),
        ('order_refund_info', 'sku_id', 'sku'),
        ('order_info', 'province_id', 'province')
),
known (lookup, id) AS (
    SELECT 'code', dic_code FROM base_dic
    UNION ALL SELECT 'sku', id FROM dim_sku_info
    UNION ALL SELECT 'province', id FROM dim_base_province
)
SELECT source_table, field_name,
    data[field_name] AS missing_value,
    count(*) AS change_ct,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM row_changes
JOIN checked USING (source_table)
ANTI JOIN known ON known.lookup = checked.lookup AND known.id = data[field_name]
WHERE change_type = 'insert'
GROUP BY ALL
