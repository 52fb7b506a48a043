-- uses: traffic_window
SELECT *,
    uj_ct / nullif(sv_ct, 0) AS bounce_rate,
    pv_ct / nullif(sv_ct, 0) AS pages_per_session,
    dur_sum / 1000 / nullif(sv_ct, 0) AS seconds_per_session
FROM (
    SELECT stt::TIMESTAMP::DATE AS dt, ch, is_new,
        sum(uv_ct)::BIGINT AS uv_ct,
        sum(sv_ct)::BIGINT AS sv_ct,
        sum(pv_ct)::BIGINT AS pv_ct,
        sum(dur_sum)::BIGINT AS dur_sum,
        sum(uj_ct)::BIGINT AS uj_ct
    FROM traffic_window
    GROUP BY ALL
)
