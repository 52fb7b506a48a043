WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT *, unnest(range(1, len(words) + 1)) AS place FROM worded
), windows AS (
    SELECT item_id, least(len(words), 10) AS size, words[place : place + 9] AS run
    FROM placed WHERE item_id IS NOT NULL AND (place = 1 OR place + 9 <= len(words))
), runs AS (
    SELECT doc_id, place, words[place : place + size - 1] AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM placed)
    WHERE item_id IS NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE item_id IS NULL
