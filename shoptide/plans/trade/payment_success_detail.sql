-- uses: order_pre_process
SELECT wide.* EXCLUDE (od_msg_id, oi_msg_id, act_msg_id, cou_msg_id, change_type, old_order_status),
    dic_name AS payment_type,
    pay.data['create_time'] AS pay_time
FROM order_pre_process AS wide
JOIN row_changes AS pay ON pay.data['order_id'] = wide.order_id
JOIN base_dic ON dic_code = pay.data['payment_type']
WHERE pay.source_table = 'payment_info' AND pay.change_type = 'update'
    AND pay.data['payment_status'] = '1602' AND wide.id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY wide.id
    ORDER BY pay.msg_id DESC, oi_ts DESC, oi_msg_id DESC, od_msg_id DESC,
        act_msg_id DESC NULLS LAST, cou_msg_id DESC NULLS LAST
)
