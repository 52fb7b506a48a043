-- uses: config_current
SELECT source_table, column_name, sink_table,
    (row_number() OVER (PARTITION BY source_table ORDER BY min(place)))::INT AS ordinal,
    'string' AS data_type,
    column_name = sink_pk AS is_primary_key,
    sink_extend
FROM (
    SELECT *,
        unnest(string_split(sink_columns, ',')) AS column_name,
        generate_subscripts(string_split(sink_columns, ','), 1) AS place
    FROM config_current
)
WHERE sink_table IS NOT NULL AND column_name <> ''
GROUP BY source_table, column_name, sink_table, sink_pk, sink_extend
