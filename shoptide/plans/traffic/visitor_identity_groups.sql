-- uses: log_records
WITH RECURSIVE devices AS (
    SELECT mid, count(DISTINCT uid) > 10 AS is_shared FROM log_records GROUP BY mid
),
links AS (
    SELECT DISTINCT mid, uid
    FROM log_records JOIN devices USING (mid)
    WHERE uid IS NOT NULL AND NOT is_shared
),
reachable (mid, other) AS (
    SELECT mid, mid FROM devices
    UNION
    SELECT reachable.mid, far.mid
    FROM reachable
    JOIN links AS near ON near.mid = reachable.other
    JOIN links AS far ON far.uid = near.uid
)
SELECT devices.mid,
    min(other) AS group_id,
    count(DISTINCT other) AS device_ct,
    count(DISTINCT uid) AS user_ct,
    is_shared
FROM devices
JOIN reachable USING (mid)
LEFT JOIN links ON links.mid = other
GROUP BY ALL
