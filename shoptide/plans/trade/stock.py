"""Reconcile stock counts with sales: remaining stock, days of supply and unexplained drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.functions.clock import DAY_SECONDS
from shoptide.functions.values import sum_or_zero, whole_number
from shoptide.operators.joins import union_by_name
from shoptide.operators.ordered import max_before, with_running_aggregates, sum_before
from shoptide.operators.scopes import max_event_time, range_filter
from shoptide.operators.skew import salted_lookup
from shoptide.plans.trade.order_join import read_placed_lines
from shoptide.plans.trade.orders import (
    placed_table,
    start_placed_lines,
    start_wide_orders,
)
from shoptide.sources.changes import (
    field,
    filter_by_table,
    read_changes,
    get_valid_changes,
)
from shoptide.sources.tables import read_table
from shoptide.storage import cached, materialize
from shoptide.streaming.history import MicroBatch, start_with_history
from shoptide.streaming.tables import SnapshotTable, ChangelogTable, sign_of
from shoptide.streaming.warehouse import Warehouse, replay

SALES_LOOKBACK_DAYS = 7
HORIZON_DAYS = 14

STOCK_LEVEL_SCHEMA = (
    "sku_id string, counted_stock bigint, counted_ts bigint, stock_left bigint, "
    "week_units bigint, days_left double, alert string"
)


def extract_stock_counts(changes: DataFrame, precedence: int) -> DataFrame:
    """Return each stock change as a ``count`` struct sortable by time; deletes have null stock."""
    stock = F.when(F.col("type") != "delete", whole_number(field("stock")))
    count = F.struct(
        "ts", F.lit(precedence).alias("precedence"), "msg_id", stock.alias("stock")
    )
    counts = filter_by_table(changes, "sku_stock").select(
        "data.sku_id", count.alias("count")
    )
    return counts.filter("sku_id IS NOT NULL")


def units_sold(order_lines: DataFrame) -> DataFrame:
    """Return the signed units sold for each order line; retractions are negative."""
    sign = sign_of(order_lines)
    sales = order_lines.select("sku_id", "od_ts", sign, F.col("sku_num") * sign)
    return sales.toDF("sku_id", "ts", "lines", "units")


def _aggregate_per_second(events: DataFrame) -> DataFrame:
    """Sum sales per SKU and second, keeping each SKU's latest stock count as a separate row."""
    sums = [sum_or_zero(name).alias(name) for name in ("lines", "units")]
    return events.groupBy("sku_id", "ts").agg(F.max("count").alias("count"), *sums)


def compute_stock_levels(
    events: DataFrame,
    as_of_ts: int,
    rate_days: int = SALES_LOOKBACK_DAYS,
    horizon_days: float = HORIZON_DAYS,
) -> DataFrame:
    """Compute stock levels for SKUs with a valid latest count. ``events`` is read more than once."""
    latest_counts = events.groupBy("sku_id").agg(F.max("count").alias("last"))
    units_since_count = sum_or_zero(
        F.when(F.col("ts") > F.col("last.ts"), F.col("units"))
    )
    recent_units = sum_or_zero(
        F.when(F.col("ts") > as_of_ts - rate_days * DAY_SECONDS, F.col("units"))
    )
    stock_left = F.col("stock_left")
    sales_rate = F.col("week_units")
    days_left = F.when(stock_left <= 0, 0.0).when(
        sales_rate > 0, rate_days * stock_left / sales_rate
    )
    alert = (
        F.when(stock_left <= 0, "sold_out")
        .when(days_left <= horizon_days, "low")
        .otherwise("ok")
    )
    return (
        salted_lookup(
            events, latest_counts.filter("last.stock IS NOT NULL"), ["sku_id"], "inner"
        )
        .groupBy("sku_id", "last.stock", F.col("last.ts").alias("counted_ts"))
        .agg(F.first("last.stock") - units_since_count, recent_units)
        .toDF("sku_id", "counted_stock", "counted_ts", "stock_left", "week_units")
        .withColumns({"days_left": days_left, "alert": alert})
    )


def level_table(warehouse: Warehouse) -> ChangelogTable:
    return warehouse.layer(
        ChangelogTable, "dws_trade_stock_level", STOCK_LEVEL_SCHEMA, keys=["sku_id"]
    )


def alert_table(warehouse: Warehouse) -> ChangelogTable:
    return warehouse.layer(
        ChangelogTable, "dws_trade_stock_alert", STOCK_LEVEL_SCHEMA, keys=["sku_id"]
    )


def _get_last_sale_time(events: DataFrame, previous_sale_ts: int) -> int:
    """Return the timestamp of the latest order line that has not been retracted.

    Lines before ``previous_sale_ts`` are scanned only if all newer ones have been retracted.
    """
    active_sales = (
        events.groupBy("ts").agg(F.sum("lines").alias("lines")).filter("lines > 0")
    )
    return max_event_time(
        active_sales.filter(F.col("ts") >= previous_sale_ts), "ts"
    ) or max_event_time(active_sales, "ts")


def start_stock_alerts(
    warehouse: Warehouse,
    rate_days: int = SALES_LOOKBACK_DAYS,
    horizon_days: float = HORIZON_DAYS,
) -> StreamingQuery:
    """Start the query that flags SKUs projected to sell out within ``horizon_days``.

    The sales rate is measured over the last ``rate_days``. Stock counts come from ``topic_db`` and
    ``topic_stock``, with the latter taking precedence on ties. Each batch recomputes the SKUs it
    contains, plus those with a sale that has just left the lookback window.
    """
    path = warehouse.state("stock_alerts", "last_sale")
    last_sale_state = SnapshotTable(warehouse.spark, path, "ts bigint")

    def process_batch(batch: MicroBatch) -> None:
        previous_sale_ts = (
            0
            if batch.is_first
            else max_event_time(last_sale_state.read(before=batch.batch_id), "ts")
        )
        as_of_ts = _get_last_sale_time(
            batch.fresh.unionByName(batch.earlier), previous_sale_ts
        )
        last_sale_state.append(
            warehouse.spark.range(as_of_ts, as_of_ts + 1, 1, 1).toDF("ts"),
            batch.batch_id,
        )
        last_sale_state.free_superseded(batch.batch_id)
        lookback_starts = sorted(
            ts - rate_days * DAY_SECONDS for ts in (previous_sale_ts, as_of_ts)
        )
        batch.wake(range_filter([tuple(lookback_starts)], "ts"))

        affected_skus = batch.touching("sku_id")
        with cached(
            compute_stock_levels(
                batch.recall(affected_skus), as_of_ts, rate_days, horizon_days
            )
        ) as levels:
            level_table(warehouse).replace(affected_skus, levels, batch.batch_id)
            alert_table(warehouse).replace(
                affected_skus, levels.filter("alert != 'ok'"), batch.batch_id
            )

    events = union_by_name(
        extract_stock_counts(warehouse.changes(), precedence=0),
        extract_stock_counts(
            get_valid_changes(warehouse.topic("topic_stock")), precedence=1
        ),
        units_sold(placed_table(warehouse).stream()),
    )
    job_name = "stock_alerts"
    return start_with_history(
        warehouse,
        job_name,
        events,
        process_batch,
        ["sku_id"],
        _aggregate_per_second,
        _aggregate_per_second,
    )


def stock_level_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining stock, days of supply and alert status of each SKU with a stock count."""
    jobs = (start_wide_orders, start_placed_lines, start_stock_alerts)
    return level_table(replay(spark, data_dir, *jobs)).read()


def compute_stock_drift(events: DataFrame) -> DataFrame:
    """Compute ``drift``, the change between a SKU's consecutive counts not explained by sales.

    Positive drift indicates a delivery or a return; negative drift indicates breakage or a lost
    sale message. Only the latest count in each second is used, and it is assumed to reflect that
    second's sales. A delete or an unparseable count breaks the sequence, and the next valid count
    starts a new one.
    """
    timestamped = events.filter("sku_id IS NOT NULL").withColumn(
        "ts", F.coalesce("ts", "count.ts")
    )
    per_second = materialize(_aggregate_per_second(timestamped), "shelf-seconds")
    running_totals = with_running_aggregates(
        per_second, ["sku_id"], ["ts"], before=sum_before(F.col("units"))
    )
    counts = running_totals.filter("count IS NOT NULL").selectExpr(
        "sku_id", "ts", "count.stock", "zeroifnull(before) + units AS sold"
    )
    previous_count = max_before(F.struct("ts", "stock", "sold"))
    return (
        with_running_aggregates(
            materialize(counts, "counts"), ["sku_id"], ["ts"], previous=previous_count
        )
        .selectExpr(
            "sku_id",
            "previous.ts AS from_ts",
            "ts AS to_ts",
            "previous.stock AS from_stock",
            "stock AS to_stock",
            "sold - previous.sold AS units_sold",
        )
        .withColumn("drift", F.expr("to_stock - from_stock + units_sold"))
        .filter("drift IS NOT NULL")
    )


def stock_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's stock gain or loss between consecutive counts, net of sales."""
    events = union_by_name(
        extract_stock_counts(read_changes(spark, data_dir), precedence=0),
        extract_stock_counts(
            get_valid_changes(read_table(spark, data_dir, "topic_stock")), precedence=1
        ),
        units_sold(read_placed_lines(spark, data_dir)),
    )
    return compute_stock_drift(events)
