-- uses: first_orders, dated_page_views
SELECT *, order_amount::DOUBLE / nullif(sum(order_amount) OVER (PARTITION BY dt), 0)::DOUBLE
    AS sales_share
FROM (
    SELECT dt, is_credited, ch, count(*) AS order_ct, count(DISTINCT user_id) AS buyer_ct,
        coalesce(sum(order_amount), 0) AS order_amount
    FROM (
        SELECT o.*, v.ch, v.msg_id IS NOT NULL AS is_credited
        FROM first_orders AS o
        LEFT JOIN (FROM dated_page_views WHERE last_page_id IS NULL) AS v
            ON v.uid = o.user_id AND v.ts // 1000 <= o.ts
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY v.ts DESC, v.msg_id) = 1
    )
    GROUP BY dt, is_credited, ch
)
