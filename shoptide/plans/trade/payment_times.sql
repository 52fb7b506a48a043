-- uses: payment_success_detail
SELECT user_id, try_strptime(pay_time, '%Y-%m-%d %H:%M:%S') AS local_time
FROM payment_success_detail
WHERE user_id IS NOT NULL AND strftime(local_time, '%Y-%m-%d %H:%M:%S') = pay_time
