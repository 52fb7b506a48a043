"""Coupon lifecycle events: claimed, applied to an order, and redeemed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide import codes
from shoptide.sources.changes import field, is_transition_to, filter_by_table
from shoptide.streaming.tables import FileLog
from shoptide.streaming.warehouse import Warehouse, replay

_COUPON_FIELDS = ("data.id", "data.coupon_id", "data.user_id")
_COUPON_SCHEMA = "msg_id bigint, id string, coupon_id string, user_id string"


def filter_coupon_changes(changes: DataFrame) -> DataFrame:
    return filter_by_table(changes, "coupon_use")


def is_claimed() -> Column:
    return F.col("type") == "insert"


def is_applied() -> Column:
    return (F.col("type") == "update") & is_transition_to(
        "coupon_status", codes.COUPON_IN_ORDER
    )


def is_redeemed() -> Column:
    """Match any update with a non-null ``used_time``, including updates made after redemption."""
    return (F.col("type") == "update") & field("used_time").isNotNull()


def _extract_coupon_events(
    changes: DataFrame, condition: Column, *columns: str
) -> DataFrame:
    return (
        filter_coupon_changes(changes)
        .filter(condition)
        .selectExpr("msg_id", *_COUPON_FIELDS, *columns, "ts")
    )


def collected_coupons(changes: DataFrame) -> DataFrame:
    return _extract_coupon_events(changes, is_claimed(), "data.get_time")


def applied_coupons(changes: DataFrame) -> DataFrame:
    return _extract_coupon_events(
        changes, is_applied(), "data.order_id", "data.using_time AS order_time"
    )


def spent_coupons(changes: DataFrame) -> DataFrame:
    return _extract_coupon_events(
        changes, is_redeemed(), "data.order_id", "data.used_time AS payment_time"
    )


def _coupon_log(warehouse: Warehouse, name: str, extra_columns_ddl: str) -> FileLog:
    schema = f"{_COUPON_SCHEMA}, {extra_columns_ddl}, ts bigint"
    return warehouse.json_log(name, schema)


def collected_log(warehouse: Warehouse) -> FileLog:
    return _coupon_log(warehouse, "dwd_tool_coupon_get", "get_time string")


def applied_log(warehouse: Warehouse) -> FileLog:
    return _coupon_log(
        warehouse, "dwd_tool_coupon_order", "order_id string, order_time string"
    )


def spent_log(warehouse: Warehouse) -> FileLog:
    return _coupon_log(
        warehouse, "dwd_tool_coupon_pay", "order_id string, payment_time string"
    )


def start_collected_coupons(warehouse: Warehouse) -> StreamingQuery:
    """Append events for coupons claimed by users."""
    events = collected_coupons(warehouse.changes())
    return warehouse.append("collected_coupons", events, collected_log(warehouse))


def start_applied_coupons(warehouse: Warehouse) -> StreamingQuery:
    """Append events for coupons applied to an order."""
    events = applied_coupons(warehouse.changes())
    return warehouse.append("applied_coupons", events, applied_log(warehouse))


def start_spent_coupons(warehouse: Warehouse) -> StreamingQuery:
    """Append events for coupons redeemed in a payment."""
    events = spent_coupons(warehouse.changes())
    return warehouse.append("spent_coupons", events, spent_log(warehouse))


def coupon_get_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coupons claimed by users."""
    return collected_log(replay(spark, data_dir, start_collected_coupons)).read()


def coupon_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coupons applied to an order."""
    return applied_log(replay(spark, data_dir, start_applied_coupons)).read()


def coupon_pay_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coupons redeemed in a payment."""
    return spent_log(replay(spark, data_dir, start_spent_coupons)).read()
