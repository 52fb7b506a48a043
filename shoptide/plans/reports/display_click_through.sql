-- uses: dated_page_views
WITH followed AS (
    SELECT dt, page_id, displays,
        lead(
            if(page_id = 'good_detail' AND item_type = 'sku_id' AND last_page_id NOT NULL, item, NULL)
        ) OVER (PARTITION BY mid ORDER BY ts, msg_id) AS opened_sku
    FROM dated_page_views
)
SELECT dt, page_id,
    shown ->> 'display_type' AS display_type,
    shown ->> 'pos_id' AS pos_id,
    count(*) AS display_ct,
    count(*) FILTER ((shown ->> 'item') = opened_sku) AS click_ct,
    click_ct / display_ct AS click_rate
FROM (SELECT dt, page_id, opened_sku, unnest(displays) AS shown FROM followed)
WHERE (shown ->> 'item_type') = 'sku_id'
GROUP BY 1, 2, 3, 4
