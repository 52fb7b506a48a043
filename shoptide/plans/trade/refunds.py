"""Refund requests and refund payouts, interval-joined to their related status changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptide import codes
from shoptide.functions.values import amount
from shoptide.operators.joins import TimeRangeCondition, with_code_name
from shoptide.sources.changes import (
    amount_field,
    field,
    fields,
    filter_inserts,
    filter_status_transitions,
    quantity_field,
)
from shoptide.streaming.event_time import (
    EVENT_TIME,
    NUM_JOIN_SALTS,
    JOIN_WAIT_SECONDS,
    interval_join,
)
from shoptide.streaming.tables import FileLog
from shoptide.streaming.warehouse import Warehouse, replay

# The source system writes these changes together, so their timestamps differ by seconds at most.
REFUND_JOIN_TOLERANCE_SECONDS = 5
PAYOUT_JOIN_TOLERANCE_SECONDS = 2

REFUND_SCHEMA = (
    "msg_id bigint, oi_msg_id bigint, id string, user_id string, order_id string, sku_id string, "
    "province_id string, create_time string, refund_type_code string, refund_type_name string, "
    "refund_reason_type_code string, refund_reason_type_name string, refund_reason_txt string, "
    "refund_num bigint, refund_amount decimal(16,2), ts bigint"
)
PAYOUT_SCHEMA = (
    "msg_id bigint, oi_msg_id bigint, ri_msg_id bigint, id string, user_id string, "
    "order_id string, sku_id string, province_id string, payment_type_code string, "
    "payment_type_name string, callback_time string, refund_num bigint, "
    "refund_amount decimal(16,2), ts bigint"
)


def _get_order_transitions(changes: DataFrame, status: str, *columns: str) -> DataFrame:
    return (
        filter_status_transitions(changes, "order_info", "order_status", status)
        .select("msg_id", "ts", *fields("id", *columns))
        .withColumnsRenamed({"msg_id": "oi_msg_id", "ts": "oi_ts", "id": "order_id"})
    )


def refund_requests(
    changes: DataFrame,
    code_lookup: DataFrame,
    limit: int = REFUND_JOIN_TOLERANCE_SECONDS,
    lateness: int | None = None,
    salts: int = 1,
) -> DataFrame:
    """Join new refund requests to their order's transition to the refund-open status."""
    requests = filter_inserts(changes, "order_refund_info").select(
        "msg_id",
        *fields(
            "id", "user_id", "order_id", "sku_id", "create_time", "refund_reason_txt"
        ),
        field("refund_type").alias("refund_type_code"),
        field("refund_reason_type").alias("refund_reason_type_code"),
        quantity_field("refund_num"),
        amount_field("refund_amount"),
        "ts",
    )
    for prefix in ("refund_type", "refund_reason_type"):
        requests = with_code_name(
            requests, code_lookup, f"{prefix}_code", f"{prefix}_name"
        )
    orders = _get_order_transitions(changes, codes.ORDER_REFUND_OPEN, "province_id")
    time_range = TimeRangeCondition("ts", "oi_ts", limit)
    joined = interval_join(
        requests, orders, ["order_id"], time_range, lateness, salts=salts
    )
    return joined.drop("oi_ts", EVENT_TIME)


def refund_log(warehouse: Warehouse) -> FileLog:
    return warehouse.json_log("dwd_trade_order_refund", REFUND_SCHEMA)


def start_refund_requests(
    warehouse: Warehouse,
    limit: int = REFUND_JOIN_TOLERANCE_SECONDS,
    lateness: int | None = JOIN_WAIT_SECONDS,
    salts: int = NUM_JOIN_SALTS,
) -> StreamingQuery:
    """Append refund requests from ``topic_db``. Live mode allows a day of lateness by default."""
    lateness = warehouse.limit(lateness)
    salts = warehouse.fixed("refund_requests", "salts", salts)
    code_lookup = warehouse.lookup("base_dic")
    requests = refund_requests(warehouse.changes(), code_lookup, limit, lateness, salts)
    return warehouse.append("refund_requests", requests, refund_log(warehouse))


def order_refund_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refund requests with the order's province and the refund type and reason names."""
    return refund_log(replay(spark, data_dir, start_refund_requests)).read()


def refund_payouts(
    changes: DataFrame,
    code_lookup: DataFrame,
    limit: int = PAYOUT_JOIN_TOLERANCE_SECONDS,
    lateness: int | None = None,
    salts: int = 1,
) -> DataFrame:
    """Join completed payouts to their order-refunded and request-accepted status transitions."""
    payouts = filter_status_transitions(
        changes, "refund_payment", "refund_status", codes.REFUND_PAID_OUT
    ).select(
        "msg_id",
        *fields("id", "order_id", "sku_id", "callback_time"),
        field("payment_type").alias("payment_type_code"),
        amount(field("total_amount")).alias("refund_amount"),
        "ts",
    )
    orders = _get_order_transitions(
        changes, codes.ORDER_REFUNDED, "user_id", "province_id"
    )
    requests = (
        filter_status_transitions(
            changes, "order_refund_info", "refund_status", codes.REFUND_REQUEST_ACCEPTED
        )
        .select(
            "msg_id", "ts", *fields("order_id", "sku_id"), quantity_field("refund_num")
        )
        .withColumnsRenamed({"msg_id": "ri_msg_id", "ts": "ri_ts"})
    )
    enriched = with_code_name(
        payouts, code_lookup, "payment_type_code", "payment_type_name"
    )
    join = partial(interval_join, lateness=lateness, salts=salts)
    enriched = join(
        enriched,
        requests,
        ["order_id", "sku_id"],
        TimeRangeCondition("ts", "ri_ts", limit),
    )
    enriched = join(
        enriched, orders, ["order_id"], TimeRangeCondition("ts", "oi_ts", limit)
    )
    return enriched.drop("oi_ts", "ri_ts", EVENT_TIME)


def payout_log(warehouse: Warehouse) -> FileLog:
    return warehouse.json_log("dwd_trade_refund_pay_suc", PAYOUT_SCHEMA)


def start_refund_payouts(
    warehouse: Warehouse,
    limit: int = PAYOUT_JOIN_TOLERANCE_SECONDS,
    lateness: int | None = JOIN_WAIT_SECONDS,
    salts: int = NUM_JOIN_SALTS,
) -> StreamingQuery:
    """Append refund payouts from ``topic_db``. Live mode allows a day of lateness by default."""
    lateness = warehouse.limit(lateness)
    salts = warehouse.fixed("refund_payouts", "salts", salts)
    code_lookup = warehouse.lookup("base_dic")
    payouts = refund_payouts(warehouse.changes(), code_lookup, limit, lateness, salts)
    return warehouse.append("refund_payouts", payouts, payout_log(warehouse))


def refund_payment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed refund payouts with their user, province, quantity and payment type."""
    return payout_log(replay(spark, data_dir, start_refund_payouts)).read()
