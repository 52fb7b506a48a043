-- uses: dated_page_views
SELECT msg_id, pos::INT AS pos,
    element ->> 'action_id' AS action_id,
    element ->> 'item' AS item,
    element ->> 'item_type' AS item_type,
    mid, uid, ch, is_new, page_id, last_page_id, ts
FROM (
    SELECT *, unnest(actions) AS element, generate_subscripts(actions, 1) AS pos
    FROM dated_page_views
)
