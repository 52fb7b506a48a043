-- uses: registration_times
SELECT start::VARCHAR AS stt, (start + INTERVAL 10 SECOND)::VARCHAR AS edt, count(*) AS register_ct
FROM (SELECT time_bucket(INTERVAL 10 SECOND, local_time) AS start FROM registration_times)
GROUP BY start
