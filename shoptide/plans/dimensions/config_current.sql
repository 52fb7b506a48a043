-- uses: config_messages
SELECT source_table, sink_table, sink_columns, sink_pk, sink_extend
FROM config_messages
QUALIFY msg_id = max(msg_id) OVER (PARTITION BY source_table) AND NOT is_deleted
