-- uses: repaired_records
SELECT msg_id, mid, uid, ar, ch, vc, os, md, ba, is_new,
    doc ->> '$.page.page_id' AS page_id,
    doc ->> '$.page.last_page_id' AS last_page_id,
    doc ->> '$.page.item' AS item,
    doc ->> '$.page.item_type' AS item_type,
    TRY_CAST(regexp_extract(doc ->> '$.page.during_time', '^-?\d+$') AS INT)::BIGINT AS during_time,
    ts, dt,
    (epoch_ms(ts // 10000 * 10000) + INTERVAL 8 HOUR)::VARCHAR AS stt,
    (epoch_ms(ts // 10000 * 10000 + 10000) + INTERVAL 8 HOUR)::VARCHAR AS edt,
    doc -> '$.actions[*]' AS actions,
    doc -> '$.displays[*]' AS displays
FROM repaired_records
WHERE NOT is_launch
