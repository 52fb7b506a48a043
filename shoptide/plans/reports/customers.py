"""Customer reports from the app log and database changes: channel attribution and lifetime value."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide import codes
from shoptide.functions.clock import day_of_millis, local_date_from_seconds
from shoptide.functions.values import safe_divide, total
from shoptide.operators.joins import union_by_name
from shoptide.operators.ordered import max_before, with_running_aggregates
from shoptide.plans.members.registrations import registrations
from shoptide.plans.traffic.windows import extract_logins
from shoptide.sources.app_log import is_session_start, read_views
from shoptide.sources.changes import (
    amount_field,
    fields,
    get_earliest_change_per_id,
    filter_inserts,
    filter_status_transitions,
    read_changes,
)
from shoptide.storage import materialize


def _extract_orders(changes: DataFrame) -> DataFrame:
    order_inserts = filter_inserts(changes, "order_info")
    return get_earliest_change_per_id(
        order_inserts, *fields("user_id"), amount_field("order_amount")
    )


def compute_channel_sales(changes: DataFrame, page_views: DataFrame) -> DataFrame:
    """Aggregate daily orders by channel using last-touch attribution.

    An order is attributed to the buyer's latest session start in or before the same second.
    Orders and session starts are unioned into one sequence per user to avoid join fan-out.
    """
    session_starts = page_views.filter(
        is_session_start() & F.col("common.uid").isNotNull()
    ).selectExpr(
        "common.uid AS user_id",
        "ts div 1000 AS ts",
        "0 AS is_order",
        "msg_id",
        "struct(ts, ~msg_id AS precedence, common.ch) AS session",
    )
    events = union_by_name(
        session_starts, _extract_orders(changes).withColumn("is_order", F.lit(1))
    )
    sort_keys = ["ts", "is_order", "msg_id"]
    last_session = max_before(F.col("session"))
    attributed = with_running_aggregates(
        materialize(events, "visits-and-orders"),
        ["user_id"],
        sort_keys,
        last=last_session,
    )
    day_total = F.sum("order_amount").over(Window.partitionBy("dt"))
    return (
        attributed.filter("is_order = 1")
        .withColumns(
            {"dt": local_date_from_seconds("ts"), "is_credited": F.isnotnull("last")}
        )
        .groupBy("dt", "is_credited", "last.ch")
        .agg(
            F.count("*").alias("order_ct"),
            F.count_distinct("user_id").alias("buyer_ct"),
            total("order_amount").alias("order_amount"),
        )
        .withColumn("sales_share", safe_divide("order_amount", day_total))
    )


def order_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders, buyers and sales by last-touch channel."""
    page_views = read_views(
        spark, data_dir, "common.uid", "common.ch", "page.last_page_id"
    )
    return compute_channel_sales(read_changes(spark, data_dir), page_views)


def compute_user_lifetime_value(changes: DataFrame, page_views: DataFrame) -> DataFrame:
    """Compute lifetime metrics per user, with no cutoff for late payments or refund payouts."""
    paid_orders = filter_status_transitions(
        changes, "order_info", "order_status", codes.ORDER_PAID
    )
    payouts = filter_status_transitions(
        changes, "refund_payment", "refund_status", codes.REFUND_PAID_OUT
    )
    refunds = (
        get_earliest_change_per_id(
            payouts, *fields("order_id"), amount_field("total_amount")
        )
        .groupBy(F.col("order_id").alias("id"))
        .agg(total("total_amount").alias("refunded"))
    )
    orders = (
        _extract_orders(changes)
        .join(
            paid_orders.select("data.id", F.lit(True).alias("is_paid")).distinct(),
            "id",
            "left",
        )
        .join(refunds, "id", "left")
    )
    events = union_by_name(
        orders.withColumn("order_dt", local_date_from_seconds("ts")),
        registrations(changes).select(
            "user_id", local_date_from_seconds("ts").alias("register_dt")
        ),
        extract_logins(page_views).select(
            F.col("uid").alias("user_id"), day_of_millis("ts").alias("login_dt")
        ),
    )
    return (
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.min("register_dt").alias("register_dt"),
            F.max("login_dt").alias("last_login_dt"),
            F.count_distinct("login_dt").alias("login_days"),
            F.min("order_dt").alias("first_order_dt"),
            F.max("order_dt").alias("last_order_dt"),
            F.count("order_dt").alias("order_ct"),
            total(F.when(F.col("is_paid"), F.col("order_amount"))).alias("paid_amount"),
            total("refunded").alias("refund_amount"),
        )
    )


def user_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's registration date, login and order activity, and paid and refunded totals."""
    page_views = read_views(spark, data_dir, "common.uid", "page.last_page_id")
    return compute_user_lifetime_value(read_changes(spark, data_dir), page_views)
