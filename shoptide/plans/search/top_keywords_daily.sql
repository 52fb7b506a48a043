-- uses: keyword_window
WITH days AS (
    SELECT stt::TIMESTAMP::DATE AS dt, keyword, sum(keyword_count)::BIGINT AS uses
    FROM keyword_window
    GROUP BY ALL
)
SELECT today.dt,
    (row_number() OVER (PARTITION BY today.dt ORDER BY today.uses DESC, today.keyword))::INT
        AS place,
    today.keyword,
    today.uses AS keyword_count,
    coalesce(yesterday.uses, 0) AS previous_count
FROM days AS today
LEFT JOIN days AS yesterday ON yesterday.keyword = today.keyword AND yesterday.dt = today.dt - 1
QUALIFY place <= 10
