-- uses: dated_page_views
SELECT msg_id, pos::INT AS pos,
    element ->> 'display_type' AS display_type,
    element ->> 'item' AS item,
    element ->> 'item_type' AS item_type,
    element ->> 'pos_id' AS pos_id,
    mid, uid, ch, is_new, page_id, last_page_id, ts
FROM (
    SELECT *, unnest(displays) AS element, generate_subscripts(displays, 1) AS pos
    FROM dated_page_views
)
