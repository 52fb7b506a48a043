-- uses: province_order_window
SELECT *,
    (rank() OVER (PARTITION BY dt ORDER BY order_amount DESC))::INT AS amount_rank,
    sum(order_amount) OVER (PARTITION BY province_id ORDER BY dt) AS running_amount
FROM (
    SELECT stt::TIMESTAMP::DATE AS dt, province_id, province_name,
        sum(order_count)::BIGINT AS order_count,
        sum(order_amount) AS order_amount
    FROM province_order_window
    GROUP BY ALL
)
