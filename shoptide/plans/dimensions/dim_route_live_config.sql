-- uses: row_changes, config_messages
WITH ruled AS (
    SELECT change.msg_id, change_type, data, is_deleted, sink_table, sink_columns,
        data[sink_pk] AS pk
    FROM row_changes AS change
    JOIN config_messages AS config
        ON config.source_table = change.source_table AND config.arrived_at <= change.arrived_at
    QUALIFY config.msg_id = max(config.msg_id) OVER (PARTITION BY change.msg_id)
)
SELECT DISTINCT msg_id, column_name, sink_table, pk, change_type, data[column_name] AS column_value
FROM (SELECT *, unnest(string_split(sink_columns, ',')) AS column_name FROM ruled)
WHERE NOT is_deleted AND sink_table IS NOT NULL AND pk IS NOT NULL AND column_name <> ''
