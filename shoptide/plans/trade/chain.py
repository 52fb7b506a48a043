"""End-to-end order pipeline, from raw CDC events to the summary tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.clock import local_date_from_seconds, date_from_time_string
from shoptide.functions.values import TOTAL_TYPE
from shoptide.plans.trade import buyers, orders, payments, sales
from shoptide.streaming.drill import layer_totals, replay_with_restart
from shoptide.streaming.tables import AppendTable
from shoptide.streaming.warehouse import Warehouse

TRADE_CHAIN = (
    orders.start_wide_orders,
    (
        orders.start_placed_lines,
        orders.start_cancelled_lines,
        payments.start_paid_lines,
    ),
    (
        sales.start_sku_window,
        buyers.start_order_user_window,
        buyers.start_payment_user_window,
    ),
)


def trade_layer_totals(warehouse: Warehouse) -> DataFrame:
    """Compute daily control totals for reconciling the persisted order layers."""

    def read_line_amounts(table: AppendTable) -> tuple[DataFrame, Column, Column]:
        amount_col = "split_total_amount"
        return (
            table.read_columns("od_ts", amount_col),
            local_date_from_seconds("od_ts"),
            F.col(amount_col),
        )

    def read_window_measure(
        table: AppendTable, measure: str
    ) -> tuple[DataFrame, Column, Column]:
        return (
            table.read_columns("stt", measure),
            date_from_time_string("stt"),
            F.col(measure),
        )

    order_users = buyers.order_user_table(warehouse)
    payment_users = buyers.payment_user_table(warehouse)
    totals = layer_totals(
        order_pre_process=read_line_amounts(orders.wide_log(warehouse)),
        order_placed_detail=read_line_amounts(orders.placed_table(warehouse)),
        order_cancel_detail=read_line_amounts(orders.cancelled_table(warehouse)),
        payment_success_detail=read_line_amounts(payments.paid_table(warehouse)),
        sku_order_window=read_window_measure(
            sales.sku_table(warehouse), "order_amount"
        ),
        order_user_window=read_window_measure(order_users, "order_unique_user_count"),
        payment_user_window=read_window_measure(
            payment_users, "payment_suc_unique_user_count"
        ),
    )
    return totals.withColumn("total", F.col("total").cast(TOTAL_TYPE))


def trade_layers_run(
    spark: SparkSession, data_dir: str, stop_at: float = 0.5
) -> DataFrame:
    """Run the order pipeline with a mid-run restart and return each layer's daily totals."""
    warehouse = replay_with_restart(
        spark, data_dir, "topic_db", *TRADE_CHAIN, stop_at=stop_at
    )
    return trade_layer_totals(warehouse)
