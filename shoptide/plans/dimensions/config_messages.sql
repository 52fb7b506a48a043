SELECT msg_id, arrived_at, is_deleted,
    if(is_deleted, doc ->> '$.before.source_table', doc ->> '$.after.source_table') AS source_table,
    doc ->> '$.after.sink_table' AS sink_table,
    doc ->> '$.after.sink_columns' AS sink_columns,
    coalesce(doc ->> '$.after.sink_pk', 'id') AS sink_pk,
    coalesce(doc ->> '$.after.sink_extend', '') AS sink_extend
FROM (
    SELECT *, (doc ->> 'op') IS NOT DISTINCT FROM 'd' AS is_deleted
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM topic_config)
)
WHERE source_table IS NOT NULL
