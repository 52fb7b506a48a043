"""Status and rating codes of the shop database; ``base_dic`` holds their display names."""

ORDER_PAID = "1002"
ORDER_CANCELLED = "1003"
ORDER_FINISHED = "1004"
ORDER_REFUND_OPEN = "1005"
ORDER_REFUNDED = "1006"

RATING_GOOD = "1201"
COUPON_IN_ORDER = "1402"
PAYMENT_SUCCEEDED = "1602"

REFUND_REQUEST_ACCEPTED = "1005"
REFUND_PAID_OUT = "0702"
