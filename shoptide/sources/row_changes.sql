-- uses: db_messages
SELECT msg_id, arrived_at, payload,
    doc ->> 'table' AS source_table,
    doc ->> 'type' AS change_type,
    (doc ->> 'ts')::BIGINT AS ts,
    (epoch_ms((doc ->> 'ts')::BIGINT * 1000) + INTERVAL 8 HOUR)::DATE AS dt,
    json_transform(doc -> 'data', '"MAP(VARCHAR, VARCHAR)"') AS data,
    json_transform(doc -> 'old', '"MAP(VARCHAR, VARCHAR)"') AS old
FROM db_messages
WHERE fault IS NULL
