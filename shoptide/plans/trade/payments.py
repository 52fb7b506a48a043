"""Paid order lines: successful payments joined to the wide order log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide import codes
from shoptide.functions.clock import millis_of_text
from shoptide.operators.joins import broadcast_if_small, with_code_name
from shoptide.operators.latest import latest_per_key
from shoptide.operators.scopes import everything, key_filter
from shoptide.operators.skew import salted_lookup
from shoptide.plans.trade.order_join import (
    MESSAGE_IDS,
    VERSION_ORDER,
    OrderJoinInputs,
    get_latest_wide_rows,
)
from shoptide.plans.trade.orders import (
    JOIN_COLUMNS,
    TIMED_ROW_SCHEMA,
    start_wide_orders,
    wide_log,
)
from shoptide.sources.changes import field, filter_updates
from shoptide.storage import materialize
from shoptide.streaming.event_time import retention_filter
from shoptide.streaming.history import MicroBatch, start_with_history
from shoptide.streaming.tables import ChangelogTable
from shoptide.streaming.warehouse import Warehouse, replay

# If an order is paid more than once, the latest payment takes precedence.
PAYMENT_ORDER = ("pay_msg_id", *VERSION_ORDER)
_PAYMENT_COLUMNS = ("pay_msg_id", "payment_type", "pay_time")


def payment_millis() -> Column:
    return millis_of_text("pay_time")


def get_successful_payments(
    changes: DataFrame, code_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return successful payment updates with their type name, dropping unknown types by default."""
    payments = (
        filter_updates(changes, "payment_info")
        .filter(field("payment_status") == codes.PAYMENT_SUCCEEDED)
        .selectExpr(
            "data.order_id",
            "msg_id AS pay_msg_id",
            "data.payment_type AS payment_code",
            "data.create_time AS pay_time",
            "ts",
        )
    )
    enriched = with_code_name(
        payments, code_lookup, "payment_code", "payment_type", how
    )
    return enriched.drop("payment_code")


def _with_last_payment(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Join each line to its order's latest payment, deduplicating first to avoid fan-out."""
    latest_payments = latest_per_key(
        payments.select("order_id", *_PAYMENT_COLUMNS), ["order_id"], ["pay_msg_id"]
    )
    return salted_lookup(lines, latest_payments, ["order_id"], "inner")


def paid_lines(parts: OrderJoinInputs, payments: DataFrame) -> DataFrame:
    """Return one row per paid line: its latest wide row joined to its order's latest payment."""
    lines = get_latest_wide_rows(parts, F.lit(True), keys=["order_id", "id"])
    line_payments = _with_last_payment(materialize(lines, "order-lines"), payments)
    return latest_per_key(line_payments, ["id"], ["pay_msg_id"])


def _with_wide_row(line_payments: DataFrame, wide_rows: DataFrame) -> DataFrame:
    """Join each paid line to its wide row on the message IDs, which form a unique key."""
    # Use a struct as the join key because struct equality is null-safe for its fields.
    version_key = F.struct(*MESSAGE_IDS).alias("_version")
    payments = broadcast_if_small(line_payments.select(version_key, *_PAYMENT_COLUMNS))
    return (
        wide_rows.select("*", version_key).join(payments, "_version").drop("_version")
    )


def paid_table(warehouse: Warehouse) -> ChangelogTable:
    schema = (
        f"{TIMED_ROW_SCHEMA}, pay_msg_id bigint, payment_type string, pay_time string"
    )
    return warehouse.layer(
        ChangelogTable, "dwd_trade_pay_detail_suc", schema, keys=["id"]
    )


def start_paid_lines(
    warehouse: Warehouse, retention: int | None = None
) -> StreamingQuery:
    """Upsert paid lines from ``topic_db`` and the wide log; either side may arrive first.

    Per-order state holds the key of each line's latest wide row and the latest payment (a row with
    a null line ID). State is kept indefinitely unless ``retention`` (seconds) is set in live mode.
    Full wide rows are looked up in the log once they are paid. Rows that have since been retracted
    are skipped, because their replacements will arrive in a later micro-batch.
    """
    log = wide_log(warehouse)
    table = paid_table(warehouse)

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["order_id", "id"], PAYMENT_ORDER)

    def process_batch(batch: MicroBatch) -> None:
        order_state = batch.recall(batch.touching("order_id"))
        lines = order_state.filter("id IS NOT NULL").select("order_id", *MESSAGE_IDS)
        line_payments = materialize(
            _with_last_payment(lines, order_state.filter("id IS NULL")), "paid-lines"
        )
        line_filter = (
            everything if batch.is_first else key_filter(line_payments, ["od_msg_id"])
        )
        paid_rows = _with_wide_row(line_payments, log.read(scope=line_filter))
        table.upsert_timed(paid_rows, batch.batch_id, PAYMENT_ORDER, payment_millis())

    def apply_retention(df: DataFrame) -> DataFrame:
        return deduplicate(
            retention_filter("ts", warehouse.limit(retention), 0, tick_ms=1000)(df)
        )

    versions = log.additions().filter("id IS NOT NULL")
    lines = versions.selectExpr("order_id", "id", *VERSION_ORDER, "oi_ts AS ts")
    payments = get_successful_payments(
        warehouse.changes(), warehouse.lookup("base_dic")
    )
    events = lines.unionByName(payments, allowMissingColumns=True)
    return start_with_history(
        warehouse,
        "paid_lines",
        events,
        process_batch,
        ["order_id"],
        deduplicate,
        apply_retention,
    )


def payment_success_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per paid order line, with its payment type and time."""
    warehouse = replay(spark, data_dir, start_wide_orders, start_paid_lines)
    return paid_table(warehouse).read().drop(*JOIN_COLUMNS, "pay_msg_id")
