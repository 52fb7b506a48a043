-- uses: log_page_detail, log_start_detail, log_action_detail, log_display_detail, log_error_detail
SELECT 'page' AS dest, msg_id, 0 AS pos, mid, is_new, ts FROM log_page_detail
UNION ALL SELECT 'start', msg_id, 0, mid, is_new, ts FROM log_start_detail
UNION ALL SELECT 'action', msg_id, pos, mid, is_new, ts FROM log_action_detail
UNION ALL SELECT 'display', msg_id, pos, mid, is_new, ts FROM log_display_detail
UNION ALL SELECT 'error', msg_id, 0, NULL, NULL, NULL FROM log_error_detail
UNION ALL SELECT 'dirty', msg_id, 0, NULL, NULL, NULL FROM log_messages WHERE fault IS NOT NULL
