-- uses: dated_page_views
SELECT msg_id, dt, stt, edt, item AS phrase
FROM dated_page_views
WHERE item_type = 'keyword' AND last_page_id = 'search' AND item IS NOT NULL
