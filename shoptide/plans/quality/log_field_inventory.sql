-- uses: repaired_records
WITH RECURSIVE sent AS (
    SELECT r.* EXCLUDE (doc), unnest(map_entries(doc::MAP(VARCHAR, JSON)), recursive := true)
    FROM repaired_records AS r
), elements AS (
    SELECT msg_id, vc, ts, is_new, rtrim(key, 's') AS dest, unnest(value -> '$[*]') AS element
    FROM sent
    WHERE key IN ('actions', 'displays') AND NOT is_launch
), outermost AS (
    SELECT if(is_launch, 'start', 'page') AS dest, vc, ts, is_new, key, value
    FROM sent
    WHERE key <> 'err' AND (is_launch OR key NOT IN ('actions', 'displays'))
    UNION ALL
    SELECT dest, sent.vc, sent.ts, sent.is_new, key, value
    FROM elements JOIN sent USING (msg_id)
    WHERE key IN ('common', 'page', 'ts')
    UNION ALL
    FROM (
        SELECT dest, vc, ts, is_new,
            unnest(map_entries(element::MAP(VARCHAR, JSON)), recursive := true)
        FROM elements
    )
    WHERE key NOT IN ('common', 'page', 'ts')
    UNION ALL
    SELECT 'error', NULL, NULL, NULL,
        unnest(map_entries(value::MAP(VARCHAR, JSON)), recursive := true)
    FROM sent
    WHERE key = 'err'
), fields (dest, vc, ts, is_new, field_path, value) AS (
    FROM outermost
    UNION ALL
    SELECT dest, vc, ts, is_new, field_path || '.' || member.key, member.value
    FROM (
        SELECT *, unnest(map_entries(value::MAP(VARCHAR, JSON))) AS member
        FROM fields
        WHERE json_type(value) = 'OBJECT'
    )
)
SELECT dest, vc, field_path,
    count(*) AS record_ct,
    count(DISTINCT if(field_path = 'common.is_new', is_new, value ->> '$'))
        FILTER (json_type(value) <> 'ARRAY') AS value_ct,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM fields
WHERE json_type(value) NOT IN ('OBJECT', 'NULL')
GROUP BY dest, vc, field_path
