-- uses: dated_page_views, cart_add_detail, order_placed_detail
WITH texts (source, ts, words) AS (
    SELECT 'SEARCH', ts, item
    FROM dated_page_views
    WHERE item_type = 'keyword' AND last_page_id = 'search'
    UNION ALL
    SELECT 'CLICK', ts, sku_name
    FROM dated_page_views JOIN dim_sku_info ON id = item
    WHERE page_id = 'good_detail' AND item_type = 'sku_id'
    UNION ALL SELECT 'CART', ts * 1000, sku_name FROM cart_add_detail
    UNION ALL SELECT 'ORDER', od_ts * 1000, sku_name FROM order_placed_detail
)
SELECT (epoch_ms(ts) + INTERVAL 8 HOUR)::DATE AS dt, source,
    lower(word) AS keyword,
    count(*) AS keyword_count
FROM (
    SELECT *, unnest(regexp_extract_all(words, '[A-Za-z0-9]+|[\x{4e00}-\x{9fff}]+')) AS word
    FROM texts
)
GROUP BY ALL
