-- uses: log_records
SELECT msg_id, doc ->> '$.err.error_code' AS error_code, doc ->> '$.err.msg' AS msg
FROM log_records
WHERE (doc ->> 'err') IS NOT NULL
