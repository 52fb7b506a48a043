-- uses: log_messages
SELECT msg_id, doc,
    doc ->> '$.common.mid' AS mid,
    doc ->> '$.common.uid' AS uid,
    doc ->> '$.common.ar' AS ar,
    doc ->> '$.common.ch' AS ch,
    doc ->> '$.common.vc' AS vc,
    doc ->> '$.common.os' AS os,
    doc ->> '$.common.md' AS md,
    doc ->> '$.common.ba' AS ba,
    doc ->> '$.common.is_new' AS sent_is_new,
    (doc ->> 'start') IS NOT NULL AS is_launch,
    (doc ->> 'ts')::BIGINT AS ts,
    (epoch_ms((doc ->> 'ts')::BIGINT) + INTERVAL 8 HOUR)::DATE AS dt
FROM log_messages
WHERE fault IS NULL
