-- uses: dated_page_views
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY mid ORDER BY ts, msg_id) AS place
    FROM dated_page_views
),
numbered AS (
    SELECT *,
        count(*) FILTER (place = 1 OR last_page_id IS NULL)
            OVER (PARTITION BY mid ORDER BY place) AS session_no
    FROM ordered
)
SELECT mid, session_no,
    min(ts) AS start_ts,
    max(ts) AS end_ts,
    first(page_id ORDER BY place) AS entry_page,
    last(page_id ORDER BY place) AS exit_page,
    count(*) AS page_ct,
    coalesce(sum(during_time), 0)::BIGINT AS dur_sum
FROM numbered
GROUP BY ALL
