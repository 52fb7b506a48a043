-- uses: order_pre_process
SELECT * EXCLUDE (od_msg_id, oi_msg_id, act_msg_id, cou_msg_id, change_type, old_order_status)
FROM order_pre_process
WHERE change_type = 'update' AND order_status = '1003' AND old_order_status IS NOT NULL
    AND id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY oi_ts DESC, oi_msg_id DESC, od_msg_id DESC,
        act_msg_id DESC NULLS LAST, cou_msg_id DESC NULLS LAST
)
