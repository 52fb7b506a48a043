"""Daily unique and first-time ordering and paying users, counted in ten-second windows."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.operators.daily import DailyCount
from shoptide.plans.trade.orders import (
    line_millis,
    placed_table,
    start_placed_lines,
    start_wide_orders,
)
from shoptide.plans.trade.payments import paid_table, payment_millis, start_paid_lines
from shoptide.streaming.daily_counts import start_daily_counts
from shoptide.streaming.tables import EARLIEST_MS_COLUMN, SIGN_COLUMN, SummaryTable
from shoptide.streaming.warehouse import Warehouse, replay


def _to_user_events(lines: DataFrame, millis: Column) -> DataFrame:
    revision_cols = [
        name for name in (EARLIEST_MS_COLUMN, SIGN_COLUMN) if name in lines.columns
    ]
    return lines.select("user_id", millis.alias("ts"), *revision_cols).dropna(
        subset=["user_id", "ts"]
    )


def get_ordering_users(order_lines: DataFrame) -> DataFrame:
    return _to_user_events(order_lines, line_millis())


def get_paying_users(payment_lines: DataFrame) -> DataFrame:
    return _to_user_events(payment_lines, payment_millis())


def _buyer_measures(prefix: str) -> dict[str, Column]:
    return {
        f"{prefix}_unique_user_count": F.lit(True),
        f"{prefix}_new_user_count": F.col("previous_dt").isNull(),
    }


ORDERING_USERS = DailyCount(
    ["user_id"], partial(_buyer_measures, "order"), looks_back=True
)
PAYING_USERS = DailyCount(
    ["user_id"], partial(_buyer_measures, "payment_suc"), looks_back=True
)


def order_user_table(warehouse: Warehouse) -> SummaryTable:
    columns = "order_unique_user_count bigint, order_new_user_count bigint"
    return warehouse.summary("dws_trade_order_window", columns)


def payment_user_table(warehouse: Warehouse) -> SummaryTable:
    columns = "payment_suc_unique_user_count bigint, payment_suc_new_user_count bigint"
    return warehouse.summary("dws_trade_payment_suc_window", columns)


def start_order_user_window(
    warehouse: Warehouse, lateness: int | None = 2
) -> StreamingQuery:
    """Start a query that counts daily unique and first-time ordering users from placed order lines."""
    return start_daily_counts(
        warehouse,
        "order_user_window",
        get_ordering_users(placed_table(warehouse).stream()),
        ORDERING_USERS,
        order_user_table(warehouse),
        lateness,
    )


def start_payment_user_window(
    warehouse: Warehouse, lateness: int | None = 2
) -> StreamingQuery:
    """Start a query that counts daily unique and first-time paying users from paid order lines."""
    return start_daily_counts(
        warehouse,
        "payment_user_window",
        get_paying_users(paid_table(warehouse).stream()),
        PAYING_USERS,
        payment_user_table(warehouse),
        lateness,
    )


def order_user_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily unique and first-time ordering user counts per window."""
    jobs = (start_wide_orders, start_placed_lines, start_order_user_window)
    return order_user_table(replay(spark, data_dir, *jobs)).read()


def payment_user_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily unique and first-time paying user counts per window."""
    jobs = (start_wide_orders, start_paid_lines, start_payment_user_window)
    return payment_user_table(replay(spark, data_dir, *jobs)).read()
