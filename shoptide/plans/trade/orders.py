"""Streaming jobs that write the wide order log and derive placed and cancelled lines from it."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.operators.scopes import Transform, everything, key_filter
from shoptide.operators.skew import salted_lookup
from shoptide.plans.trade.order_join import (
    MESSAGE_IDS,
    ORDER_JOIN_TOLERANCE_SECONDS,
    VERSION_ORDER,
    is_cancellation,
    is_placement,
    order_events,
    build_order_join_inputs,
    build_wide_rows,
)
from shoptide.streaming.event_time import JOIN_WAIT_SECONDS, drop_late, retention_filter
from shoptide.streaming.history import MicroBatch, start_with_history
from shoptide.streaming.tables import EARLIEST_MS_COLUMN, ChangelogTable
from shoptide.streaming.warehouse import Warehouse, replay

# Wide row columns that hold join metadata rather than order data.
JOIN_COLUMNS = (*MESSAGE_IDS, "change_type", "old_order_status", EARLIEST_MS_COLUMN)

WIDE_ROW_SCHEMA = (
    "od_msg_id bigint, oi_msg_id bigint, act_msg_id bigint, cou_msg_id bigint, "
    "id string, order_id string, sku_id string, sku_name string, order_price decimal(16,2), "
    "sku_num bigint, create_time string, source_type string, source_id string, "
    "split_total_amount decimal(16,2), split_activity_amount decimal(16,2), "
    "split_coupon_amount decimal(16,2), split_original_amount decimal(38,2), od_ts bigint, "
    "order_status string, user_id string, operate_time string, province_id string, "
    "change_type string, old_order_status string, oi_ts bigint, "
    "activity_id string, activity_rule_id string, coupon_id string, coupon_use_id string"
)
TIMED_ROW_SCHEMA = f"{WIDE_ROW_SCHEMA}, {EARLIEST_MS_COLUMN} bigint"


def line_millis() -> Column:
    return F.col("od_ts") * 1000


def wide_log(warehouse: Warehouse) -> ChangelogTable:
    options = {"file_format": "json", "keys": MESSAGE_IDS, "searched_by": ["od_msg_id"]}
    return warehouse.layer(
        ChangelogTable, "dwd_trade_order_pre_process", WIDE_ROW_SCHEMA, **options
    )


def placed_table(warehouse: Warehouse) -> ChangelogTable:
    return warehouse.layer(
        ChangelogTable, "dwd_trade_order_detail", TIMED_ROW_SCHEMA, keys=["id"]
    )


def cancelled_table(warehouse: Warehouse) -> ChangelogTable:
    return warehouse.layer(
        ChangelogTable, "dwd_trade_cancel_detail", TIMED_ROW_SCHEMA, keys=["id"]
    )


def _related_events_filter(reference_events: DataFrame) -> Transform:
    """Build a filter for events that share an order ID or line ID with ``reference_events``."""
    key_exprs = {
        "order_id": F.coalesce("od.order_id", "oi.order_id"),
        "line_id": F.coalesce("od.id", "act.id", "cou.id"),
    }

    def filter_related(events: DataFrame) -> DataFrame:
        flagged = events.withColumns(key_exprs)
        for name, expr in key_exprs.items():
            distinct_keys = reference_events.select(
                expr.alias(name), F.lit(True).alias(f"shares_{name}")
            ).distinct()
            flagged = salted_lookup(flagged, distinct_keys, [name])
        return flagged.filter("shares_order_id OR shares_line_id").select(
            events.columns
        )

    return filter_related


def _get_affected_events(batch: MicroBatch, limit: int) -> DataFrame:
    """Return lines that are new or may match a new event, plus all events that may join to them."""

    def filter_lines(events: DataFrame) -> DataFrame:
        return events.filter("od IS NOT NULL")

    def filter_right_side(events: DataFrame) -> DataFrame:
        return events.filter("od IS NULL")

    events = batch.recall(
        batch.around("ts", limit),
        filter_lines,
        _related_events_filter(filter_right_side(batch.fresh)),
    )
    right_events = batch.known(
        batch.around("ts", 2 * limit),
        filter_right_side,
        _related_events_filter(filter_lines(events)),
    )
    return events.unionByName(right_events)


def start_wide_orders(
    warehouse: Warehouse,
    limit: int = ORDER_JOIN_TOLERANCE_SECONDS,
    lateness: int | None = JOIN_WAIT_SECONDS,
) -> StreamingQuery:
    """Write the wide order log from ``topic_db``. Live mode allows a day of lateness by default.

    A line is emitted as soon as it matches its order. If its activity or coupon arrives in a later
    micro-batch, the incomplete row is retracted and replaced with the complete one.
    """
    lateness = warehouse.limit(lateness)
    table = wide_log(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        events = batch.fresh if batch.is_first else _get_affected_events(batch, limit)
        join_inputs = build_order_join_inputs(
            events, warehouse.lookup("base_dic"), limit
        )
        line_filter = (
            everything
            if batch.is_first
            else key_filter(join_inputs.lines, ["od_msg_id"])
        )
        table.replace(line_filter, build_wide_rows(join_inputs), batch.batch_id)

    events = drop_late(
        order_events(warehouse.changes()), F.col("ts") * 1000, lateness, ["msg_id"]
    )
    apply_retention = retention_filter("ts", lateness, 2 * limit, tick_ms=1000)
    return start_with_history(
        warehouse, "wide_orders", events, process_batch, ["ts"], retain=apply_retention
    )


def _start_line_upserts(
    warehouse: Warehouse, job_name: str, is_wanted: Column, table: ChangelogTable
) -> StreamingQuery:
    # Retractions can be ignored: each is followed by a later version that wins the upsert anyway.
    versions = (
        wide_log(warehouse).additions().filter(is_wanted & F.col("id").isNotNull())
    )
    upsert = partial(table.upsert_timed, order=VERSION_ORDER, millis=line_millis())
    return warehouse.each_batch(job_name, versions, upsert)


def start_placed_lines(warehouse: Warehouse) -> StreamingQuery:
    """Upsert each order line as of order placement from the wide log."""
    return _start_line_upserts(
        warehouse, "placed_lines", is_placement(), placed_table(warehouse)
    )


def start_cancelled_lines(warehouse: Warehouse) -> StreamingQuery:
    """Upsert cancelled order lines from the wide log."""
    table = cancelled_table(warehouse)
    return _start_line_upserts(warehouse, "cancelled_lines", is_cancellation(), table)


def order_pre_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide order log: lines joined to their order changes, activities and coupons."""
    return wide_log(replay(spark, data_dir, start_wide_orders)).read()


def order_placed_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per placed order line."""
    warehouse = replay(spark, data_dir, start_wide_orders, start_placed_lines)
    return placed_table(warehouse).read().drop(*JOIN_COLUMNS, "operate_time", "oi_ts")


def order_cancel_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cancelled line; ``operate_time`` and ``oi_ts`` are the cancellation time."""
    warehouse = replay(spark, data_dir, start_wide_orders, start_cancelled_lines)
    return cancelled_table(warehouse).read().drop(*JOIN_COLUMNS)
