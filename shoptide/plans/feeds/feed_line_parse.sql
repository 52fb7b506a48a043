SELECT feed, parts[1] AS id, parts[2] AS attribute, TRY_CAST(parts[3] AS BIGINT) AS ts
FROM (SELECT feed, string_split(line, ',') AS parts FROM feed_lines)
WHERE regexp_full_match(parts[3], '[+-]?[0-9]+') AND ts IS NOT NULL
