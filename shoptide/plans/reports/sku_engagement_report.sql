-- uses: log_display_detail, favor_add_detail, cart_add_detail, order_placed_detail, comment_detail
WITH touches (kind, ts, sku_id, units) AS (
    SELECT 'display', ts, item, 1 FROM log_display_detail WHERE item_type = 'sku_id'
    UNION ALL SELECT 'view', ts, item, 1
        FROM dated_page_views WHERE page_id = 'good_detail' AND item_type = 'sku_id'
    UNION ALL SELECT 'favourite', ts * 1000, sku_id, 1 FROM favor_add_detail
    UNION ALL SELECT 'cart', ts * 1000, sku_id, sku_num FROM cart_add_detail
    UNION ALL SELECT 'order', od_ts * 1000, sku_id, sku_num FROM order_placed_detail
    UNION ALL SELECT 'review', ts * 1000, sku_id, 1 FROM comment_detail
    UNION ALL SELECT 'praise', ts * 1000, sku_id, 1 FROM comment_detail WHERE appraise_code = '1201'
)
SELECT (epoch_ms(ts) + INTERVAL 8 HOUR)::DATE AS dt, sku_id,
    count(*) FILTER (kind = 'display') AS display_ct,
    count(*) FILTER (kind = 'view') AS view_ct,
    count(*) FILTER (kind = 'favourite') AS favor_ct,
    coalesce(sum(units) FILTER (kind = 'cart'), 0)::BIGINT AS cart_units,
    coalesce(sum(units) FILTER (kind = 'order'), 0)::BIGINT AS order_units,
    count(*) FILTER (kind = 'review') AS comment_ct,
    count(*) FILTER (kind = 'praise') AS good_comment_ct
FROM touches
WHERE sku_id IS NOT NULL
GROUP BY ALL
