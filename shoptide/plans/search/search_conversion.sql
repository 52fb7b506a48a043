-- uses: dated_page_views, search_phrases, log_action_detail
WITH numbered AS (
    SELECT views.*, phrase,
        count(*) FILTER (phrase IS NOT NULL OR last_page_id IS NULL)
            OVER (PARTITION BY mid ORDER BY ts, msg_id) AS stretch
    FROM dated_page_views AS views LEFT JOIN search_phrases USING (msg_id)
), stretches AS (
    SELECT max(dt) FILTER (phrase IS NOT NULL) AS dt, max(phrase) AS phrase,
        bool_or(page_id = 'good_detail' AND item_type = 'sku_id') AS opened,
        bool_or(msg_id IN (SELECT msg_id FROM log_action_detail WHERE action_id = 'cart_add'))
            AS added,
        bool_or(page_id = 'trade') AS checked_out
    FROM numbered
    GROUP BY mid, stretch
)
SELECT dt, keyword,
    count(*) AS search_ct,
    count(*) FILTER (opened) AS product_ct,
    count(*) FILTER (added) AS cart_ct,
    count(*) FILTER (checked_out) AS checkout_ct,
    checkout_ct / search_ct AS checkout_rate
FROM (
    SELECT *, unnest(list_distinct(
        [lower(word) FOR word IN regexp_extract_all(phrase, '[A-Za-z0-9]+|[\x{4e00}-\x{9fff}]+')]
    )) AS keyword
    FROM stretches
)
GROUP BY dt, keyword
