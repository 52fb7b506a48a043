-- uses: dated_page_views, cart_add_detail
WITH clicks AS (
    SELECT msg_id, pos::INT AS pos, uid,
        element ->> 'item' AS sku_id,
        coalesce(TRY_CAST(regexp_extract(element ->> 'ts', '^\d{1,13}$') AS BIGINT), ts) AS click_ts
    FROM (
        SELECT *, unnest(actions) AS element, generate_subscripts(actions, 1) AS pos
        FROM dated_page_views
    )
    WHERE (element ->> 'action_id') = 'cart_add'
)
SELECT clicks.*, count(cart.msg_id) AS match_ct, min(cart.msg_id) AS cart_msg_id
FROM clicks
LEFT JOIN cart_add_detail AS cart
    ON cart.user_id = uid AND cart.sku_id = clicks.sku_id AND abs(cart.ts * 1000 - click_ts) <= 2000
GROUP BY ALL
