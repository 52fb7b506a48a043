-- uses: search_phrases
SELECT stt, edt, 'SEARCH' AS source, lower(word) AS keyword, count(*) AS keyword_count
FROM (
    SELECT stt, edt, unnest(regexp_extract_all(phrase, '[A-Za-z0-9]+|[\x{4e00}-\x{9fff}]+')) AS word
    FROM search_phrases
)
GROUP BY ALL
