-- uses: row_changes
SELECT (epoch_ms(ts // 10 * 10000) + INTERVAL 8 HOUR)::VARCHAR AS stt,
    (epoch_ms(ts // 10 * 10000 + 10000) + INTERVAL 8 HOUR)::VARCHAR AS edt,
    data['province_id'] AS province_id,
    if(province.id IS NULL, '', province.name) AS province_name,
    count(*) AS order_count,
    coalesce(sum(TRY_CAST(data['order_amount'] AS DECIMAL(16, 2))), 0) AS order_amount
FROM row_changes
LEFT JOIN dim_base_province AS province ON province.id = data['province_id']
WHERE source_table = 'order_info' AND change_type = 'insert'
GROUP BY ALL
