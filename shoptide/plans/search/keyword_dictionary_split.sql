-- uses: search_phrases
WITH RECURSIVE vocabulary (entry) AS (
    SELECT tm_name FROM dim_base_trademark
    UNION SELECT name FROM dim_base_category1
    UNION SELECT name FROM dim_base_category2
    UNION SELECT name FROM dim_base_category3
),
runs AS (
    SELECT msg_id, unnest(found) AS run, generate_subscripts(found, 1) AS run_no
    FROM (
        SELECT msg_id, regexp_extract_all(phrase, '[A-Za-z0-9]+|[\x{4e00}-\x{9fff}]+') AS found
        FROM search_phrases
    )
),
positions AS (
    SELECT *, unnest(generate_series(1, length(run))) AS start FROM runs WHERE unicode(run) > 127
),
candidates AS (
    SELECT msg_id, run_no, start,
        coalesce(arg_max(entry, length(entry)), run[start]) AS word,
        if(count(entry) > 0, 'dictionary', 'single') AS kind
    FROM positions
    LEFT JOIN vocabulary ON entry[1] = run[start] AND starts_with(run[start:], entry)
    GROUP BY msg_id, run_no, start, run
    UNION ALL
    SELECT msg_id, run_no, 1, lower(run), 'latin' FROM runs WHERE unicode(run) <= 127
),
taken AS (
    SELECT * FROM candidates WHERE start = 1
    UNION ALL
    SELECT candidates.*
    FROM taken JOIN candidates USING (msg_id, run_no)
    WHERE candidates.start = taken.start + length(taken.word)
)
SELECT msg_id,
    (row_number() OVER (PARTITION BY msg_id ORDER BY run_no, start))::INT AS pos,
    word, kind
FROM taken
