-- uses: user_register_detail
SELECT user_id, try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS local_time
FROM user_register_detail
WHERE strftime(local_time, '%Y-%m-%d %H:%M:%S') = create_time
