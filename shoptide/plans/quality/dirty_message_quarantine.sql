-- uses: log_messages, db_messages
SELECT topic, msg_id, fault AS reason, coalesce(payload, '') AS payload
FROM (
    SELECT 'topic_log' AS topic, msg_id, fault, payload FROM log_messages
    UNION ALL
    SELECT 'topic_db', msg_id, fault, payload FROM db_messages
)
WHERE fault IS NOT NULL
