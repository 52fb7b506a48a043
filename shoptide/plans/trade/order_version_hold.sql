-- uses: order_join_changelog
WITH RECURSIVE versions AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY id ORDER BY instant, at_msg_id, od_msg_id, act_msg_id NULLS FIRST
        ) AS place
    FROM (SELECT *, epoch_ms(rtrim(row_op_ts, 'Z')::TIMESTAMP) AS instant FROM order_join_changelog)
    WHERE op = '+'
),
held (id, place, hold_no, opened) AS (
    SELECT id, place, 1, instant FROM versions WHERE place = 1
    UNION ALL
    SELECT versions.id, versions.place,
        if(instant - opened < 5000, hold_no, hold_no + 1),
        if(instant - opened < 5000, opened, instant)
    FROM held JOIN versions ON versions.id = held.id AND versions.place = held.place + 1
)
SELECT id, hold_no,
    count(*) OVER (PARTITION BY id, hold_no) AS version_ct,
    od_msg_id, act_msg_id, activity_id, row_op_ts
FROM held JOIN versions USING (id, place)
QUALIFY place = max(place) OVER (PARTITION BY id, hold_no)
