WITH messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM (SELECT *, 1 AS precedence FROM topic_stock UNION ALL SELECT *, 0 FROM topic_db)
)
SELECT doc ->> '$.data.sku_id' AS sku_id, doc ->> 'type' AS change_type,
    TRY_CAST(regexp_extract(doc ->> '$.data.stock', '^-?\d+$') AS INT)::BIGINT AS counted_stock,
    (doc ->> 'ts')::BIGINT AS counted_ts, precedence, msg_id
FROM messages
WHERE (doc ->> 'table') = 'sku_stock' AND change_type IS NOT NULL AND sku_id IS NOT NULL
    AND regexp_full_match(doc ->> 'ts', '[0-9]{1,10}')
