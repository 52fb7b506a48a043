"""Cart, order, payment, refund and coupon jobs, all driven by change data capture (CDC)."""
