-- uses: row_changes
WITH links (link, seeker, partner, reach) AS (
    VALUES ('order', 'order_detail', 'order_info', 905),
        ('cancel', 'order_info 1003', 'order_detail', 905),
        ('refund', 'order_refund_info', 'order_info 1005', 5),
        ('payout', 'refund_payment 0702', 'order_info 1006', 2)
),
order_events AS (
    SELECT msg_id, ts, dt,
        if(source_table = 'order_info', data['id'], data['order_id']) AS order_id,
        if(source_table = 'order_info', 'order_status', 'refund_status') AS status,
        CASE
            WHEN change_type = 'insert' THEN source_table
            WHEN change_type = 'update' AND old[status] IS NOT NULL
                THEN source_table || ' ' || data[status]
        END AS kind
    FROM row_changes
),
gaps AS (
    SELECT link, reach, own.dt, min(abs(other.ts - own.ts)) AS gap
    FROM links
    JOIN order_events AS own ON own.kind = seeker
    LEFT JOIN order_events AS other ON other.kind = partner AND other.order_id = own.order_id
    GROUP BY link, reach, own.dt, own.msg_id
)
SELECT link, dt,
    count(*) FILTER (gap <= reach) AS matched_ct,
    count(*) FILTER (gap > reach) AS beyond_ct,
    count(*) FILTER (gap IS NULL) AS orphan_ct,
    max(gap) AS max_gap
FROM gaps
GROUP BY ALL
