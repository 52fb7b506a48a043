-- uses: repaired_records
SELECT msg_id, mid, uid, ar, ch, vc, os, md, ba, is_new,
    doc ->> '$.start.entry' AS entry,
    TRY_CAST(regexp_extract(doc ->> '$.start.loading_time', '^-?\d+$') AS INT)::BIGINT
        AS loading_time,
    doc ->> '$.start.open_ad_id' AS open_ad_id,
    TRY_CAST(regexp_extract(doc ->> '$.start.open_ad_ms', '^-?\d+$') AS INT)::BIGINT AS open_ad_ms,
    ts
FROM repaired_records
WHERE is_launch
