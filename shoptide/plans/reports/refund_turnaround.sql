-- uses: payout_changes
SELECT dt, refund_type_code,
    (SELECT dic_name FROM base_dic WHERE dic_code = refund_type_code) AS refund_type_name,
    refund_reason_type_code,
    (SELECT dic_name FROM base_dic WHERE dic_code = refund_reason_type_code)
        AS refund_reason_type_name,
    count(*) AS request_ct,
    count(*) FILTER (wait IS NULL) AS open_ct,
    coalesce(sum(refund_amount) FILTER (wait IS NULL), 0) AS open_amount,
    avg(wait) AS mean_seconds,
    quantile_disc(wait, 0.5) AS median_seconds,
    max(wait) AS max_seconds
FROM (
    SELECT dt, data['refund_type'] AS refund_type_code,
        data['refund_reason_type'] AS refund_reason_type_code,
        TRY_CAST(data['refund_amount'] AS DECIMAL(16, 2)) AS refund_amount,
        (SELECT min(p.ts) FROM payout_changes AS p
            WHERE p.order_id = r.data['order_id'] AND p.sku_id = r.data['sku_id'] AND p.ts >= r.ts
        ) - ts AS wait
    FROM row_changes AS r
    WHERE source_table = 'order_refund_info' AND change_type = 'insert' AND data['id'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY data['id'] ORDER BY ts, msg_id) = 1
)
GROUP BY dt, refund_type_code, refund_reason_type_code
