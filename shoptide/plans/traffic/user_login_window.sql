-- uses: login_days
SELECT stt, edt,
    count(*) FILTER (ts - epoch_ms(previous_dt - INTERVAL 8 HOUR) > 604800000) AS back_ct,
    count(*) AS uu_ct
FROM (SELECT *, lag(dt) OVER (PARTITION BY uid ORDER BY dt) AS previous_dt FROM login_days)
GROUP BY ALL
