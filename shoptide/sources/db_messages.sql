-- Fractions are quoted first, as the JSON reader would drop their trailing zeros.
SELECT msg_id, arrived_at, payload, doc,
    CASE
        WHEN coalesce(trim(payload, ' '), '') = '' THEN 'empty'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN (doc ->> 'table') IS NULL OR (doc ->> 'type') IS NULL
            OR NOT regexp_full_match(coalesce(doc ->> 'ts', ''), '[0-9]{1,10}') THEN 'incomplete'
        WHEN (doc ->> 'type') IN ('bootstrap-start', 'bootstrap-complete') THEN 'marker'
    END AS fault
FROM (
    SELECT *,
        CASE WHEN json_valid(payload)
            THEN regexp_replace(payload, '(\w"\s*:\s*)(-?\d+\.\d+)(\s*[,}])', '\1"\2"\3', 'g')::JSON
        END AS doc
    FROM topic_db
)
