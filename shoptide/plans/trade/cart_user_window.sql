-- uses: cart_add_detail
SELECT start::VARCHAR AS stt,
    (start + INTERVAL 10 SECOND)::VARCHAR AS edt,
    count(*) AS cart_add_uu_ct
FROM (
    SELECT epoch_ms(min(ts) // 10 * 10000) + INTERVAL 8 HOUR AS start
    FROM cart_add_detail
    WHERE user_id IS NOT NULL
    GROUP BY user_id, (epoch_ms(ts * 1000) + INTERVAL 8 HOUR)::DATE
)
GROUP BY start
