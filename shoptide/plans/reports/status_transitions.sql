-- uses: row_changes
WITH statuses (source_table, status) AS (
    VALUES ('order_info', 'order_status'),
        ('payment_info', 'payment_status'),
        ('coupon_use', 'coupon_status'),
        ('order_refund_info', 'refund_status'),
        ('refund_payment', 'refund_status')
)
SELECT dt, source_table,
    old[status] AS from_status,
    data[status] AS to_status,
    earlier.dic_name AS from_name,
    later.dic_name AS to_name,
    count(*) AS change_ct,
    count(DISTINCT data['id']) AS row_ct
FROM row_changes
JOIN statuses USING (source_table)
LEFT JOIN base_dic AS earlier ON earlier.dic_code = old[status]
LEFT JOIN base_dic AS later ON later.dic_code = data[status]
WHERE change_type = 'update' AND old[status] IS NOT NULL
GROUP BY ALL
