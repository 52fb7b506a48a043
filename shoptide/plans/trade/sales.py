"""Ten-second window aggregates of sales by province and by SKU, and of refunds by product and user.

Dimension names are joined after aggregation and reloaded for each batch, so a dimension change
appears in the next window that is written.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.functions.clock import WINDOW_MS, window_bounds, window_start
from shoptide.functions.values import total
from shoptide.operators.joins import enrich
from shoptide.operators.latest import earliest_per_key
from shoptide.plans.dimensions.products import with_hierarchy, with_product_group
from shoptide.plans.dimensions.store import current_dimensions
from shoptide.plans.trade.order_join import VERSION_ORDER
from shoptide.plans.trade.orders import (
    placed_table,
    start_placed_lines,
    start_wide_orders,
)
from shoptide.plans.trade.refunds import refund_log, start_refund_requests
from shoptide.sources.changes import amount_field, filter_inserts
from shoptide.sources.tables import LookupReader
from shoptide.storage import materialize
from shoptide.streaming.event_time import (
    drop_late,
    retention_filter,
    tumble,
    with_event_time,
)
from shoptide.streaming.history import MicroBatch, start_with_history
from shoptide.streaming.tables import (
    EARLIEST_MS_COLUMN,
    SIGN_COLUMN,
    SummaryTable,
    sign_of,
)
from shoptide.streaming.warehouse import Warehouse, replay

# Maps each summary amount column to its source column in the order line.
LINE_AMOUNTS = {
    "original_amount": "split_original_amount",
    "activity_amount": "split_activity_amount",
    "coupon_amount": "split_coupon_amount",
    "order_amount": "split_total_amount",
}
_PRODUCT_HIERARCHY_SCHEMA = ", ".join(
    f"{level}_id string, {level}_name string"
    for level in ("trademark", "category1", "category2", "category3")
)


def extract_new_orders(changes: DataFrame) -> DataFrame:
    orders = filter_inserts(changes, "order_info")
    return orders.select("ts", "data.province_id", amount_field("order_amount"))


def aggregate_province_orders(
    orders: DataFrame, lateness: int | None = None
) -> DataFrame:
    return tumble(
        with_event_time(orders, F.col("ts") * 1000, lateness),
        ["province_id"],
        order_count=F.count("*"),
        order_amount=total("order_amount"),
    )


def with_province_name(df: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add ``province_name``, using an empty string to tell unmatched provinces from null names."""
    enriched = enrich(
        df, provinces, "province_id", {"known_id": "id", "province_name": "name"}
    )
    name = F.when(F.col("known_id").isNull(), "").otherwise(F.col("province_name"))
    return enriched.withColumn("province_name", name).drop("known_id")


def province_table(warehouse: Warehouse) -> SummaryTable:
    return warehouse.summary(
        "dws_trade_province_order_window",
        "province_id string, province_name string, order_count bigint, order_amount decimal(38,2)",
        keys=["province_id"],
    )


def start_province_window(
    warehouse: Warehouse, lateness: int | None = 2
) -> StreamingQuery:
    """Start the query that aggregates new orders from ``topic_db`` by province."""
    table = province_table(warehouse)
    dimensions = current_dimensions(warehouse)

    def write_batch(totals: DataFrame, batch_id: int) -> None:
        table.write(
            with_province_name(totals, dimensions("dim_base_province")), batch_id
        )

    totals = aggregate_province_orders(
        extract_new_orders(warehouse.changes()), warehouse.limit(lateness)
    )
    return warehouse.each_batch("province_window", totals, write_batch, "update")


def province_order_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and amount per province and window."""
    return province_table(replay(spark, data_dir, start_province_window)).read()


def compute_line_sales(order_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each order line's signed contribution to its window; retractions are negative.

    Lines with a null user or source type are dropped.
    """
    sign = sign_of(order_lines)
    return order_lines.dropna(subset=["user_id", "source_type"]).select(
        window_start(F.col("od_ts") * 1000).alias("start"),
        "sku_id",
        F.col("sku_name").alias("line_name"),
        sign.alias("line_ct"),
        *[(F.col(source) * sign).alias(name) for name, source in LINE_AMOUNTS.items()],
        *extra_columns,
    )


def _sum_by_name(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    sums = [
        F.sum("line_ct").alias("line_ct"),
        *[total(name).alias(name) for name in LINE_AMOUNTS],
    ]
    return sales.groupBy("start", "sku_id", "line_name").agg(*sums, *extra_aggs)


def aggregate_sku_sales(sales: DataFrame, dimensions: LookupReader) -> DataFrame:
    """Sum :func:`compute_line_sales` output per window and SKU, and join the product hierarchy.

    A SKU missing from the dimension table falls back to the name on its order lines. The amounts
    are null if every line has been retracted.
    """
    has_active_lines = F.col("line_ct") > 0
    totals = (
        _sum_by_name(sales)
        .groupBy("start", "sku_id")
        .agg(
            F.min(F.when(has_active_lines, F.col("line_name"))).alias("line_name"),
            *[
                F.when(F.bool_or(has_active_lines), total(name)).alias(name)
                for name in LINE_AMOUNTS
            ],
        )
    )
    sku_columns = {name: name for name in ("sku_name", "spu_id", "category3_id")}
    sku_columns |= {"trademark_id": "tm_id", "known_id": "id"}
    enriched = with_hierarchy(
        enrich(totals, dimensions("dim_sku_info"), "sku_id", sku_columns), dimensions
    )
    enriched = enriched.withColumn(
        "sku_name", F.nvl2("known_id", "sku_name", "line_name")
    )
    return enriched.select(*window_bounds("start"), "*").drop(
        "start", "line_name", "known_id", "is_complete"
    )


def sku_table(warehouse: Warehouse) -> SummaryTable:
    amounts_ddl = ", ".join(f"{name} decimal(38,2)" for name in LINE_AMOUNTS)
    product_ddl = "sku_id string, sku_name string, spu_id string, spu_name string"
    schema = f"{_PRODUCT_HIERARCHY_SCHEMA}, {product_ddl}, {amounts_ddl}"
    return warehouse.summary("dws_trade_sku_order_window", schema, keys=["sku_id"])


def start_sku_window(warehouse: Warehouse, lateness: int | None = 2) -> StreamingQuery:
    """Start the query that aggregates the latest version of each placed order line by SKU.

    In a live run, updates to a line are ignored once its window has closed.
    """
    lateness = warehouse.limit(lateness)
    table = sku_table(warehouse)
    dimensions = current_dimensions(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        sales = batch.recall(batch.touching("start", "sku_id"))
        table.write(aggregate_sku_sales(sales, dimensions), batch.batch_id)

    def pre_aggregate(sales: DataFrame) -> DataFrame:
        return _sum_by_name(sales, F.max(EARLIEST_MS_COLUMN).alias(EARLIEST_MS_COLUMN))

    def compact_history(sales: DataFrame) -> DataFrame:
        return pre_aggregate(
            retention_filter("start", lateness, WINDOW_MS, now=EARLIEST_MS_COLUMN)(
                sales
            )
        )

    changelog = placed_table(warehouse).stream()
    lines = drop_late(
        changelog,
        EARLIEST_MS_COLUMN,
        lateness,
        [*VERSION_ORDER, SIGN_COLUMN],
        by_window=True,
    )
    sales = compute_line_sales(lines, EARLIEST_MS_COLUMN)
    return start_with_history(
        warehouse,
        "sku_window",
        sales,
        process_batch,
        ["start"],
        pre_aggregate,
        compact_history,
    )


def sku_order_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts and discounts per SKU and window, with SPU, trademark and categories."""
    jobs = (start_wide_orders, start_placed_lines, start_sku_window)
    return sku_table(replay(spark, data_dir, *jobs)).read()


def get_refunded_orders(requests: DataFrame, dimensions: LookupReader) -> DataFrame:
    """Return refunds with their window and product group. ``requests`` is read more than once."""
    start = window_start(F.col("ts") * 1000).alias("start")
    arrival_order = F.greatest("msg_id", "oi_msg_id").alias("arrival")
    refunds = requests.select(start, "user_id", "sku_id", "order_id", arrival_order)
    return with_product_group(refunds, dimensions)


def _keep_first_seen_group(refunds: DataFrame) -> DataFrame:
    """Deduplicate refunds, keeping the first product group even if the SKU is later reassigned."""
    return earliest_per_key(
        refunds, ["start", "user_id", "sku_id", "order_id"], ["arrival"]
    )


def count_refunded_orders(refunds: DataFrame, dimensions: LookupReader) -> DataFrame:
    """Count distinct refunded orders per window, trademark, leaf category and user.

    ``refunds`` is the output of :func:`get_refunded_orders`.
    """
    counts = (
        _keep_first_seen_group(refunds)
        .groupBy("start", "trademark_id", "category3_id", "user_id")
        .agg(F.count_distinct("order_id").alias("refund_count"))
    )
    enriched = with_hierarchy(counts, dimensions)
    return enriched.select(*window_bounds("start"), "*").drop("start", "is_complete")


def refund_table(warehouse: Warehouse) -> SummaryTable:
    return warehouse.summary(
        "dws_trade_trademark_category_user_refund_window",
        f"{_PRODUCT_HIERARCHY_SCHEMA}, user_id string, refund_count bigint",
        keys=["trademark_id", "category3_id", "user_id"],
    )


def start_refund_window(
    warehouse: Warehouse, lateness: int | None = 2
) -> StreamingQuery:
    """Start the query that counts refunded orders from the refund request log."""
    lateness = warehouse.limit(lateness)
    table = refund_table(warehouse)
    dimensions = current_dimensions(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        refunds = batch.recall(batch.touching("start", "user_id"))
        table.write(count_refunded_orders(refunds, dimensions), batch.batch_id)

    requests = drop_late(
        refund_log(warehouse).stream(),
        F.col("ts") * 1000,
        lateness,
        identity=["msg_id", "oi_msg_id"],
        by_window=True,
    )

    def enrich_refunds(batch_df: DataFrame) -> DataFrame:
        return get_refunded_orders(materialize(batch_df, "refunds"), dimensions)

    def compact_history(refunds: DataFrame) -> DataFrame:
        return _keep_first_seen_group(
            retention_filter("start", lateness, WINDOW_MS)(refunds)
        )

    job_name = "refund_window"
    return start_with_history(
        warehouse,
        job_name,
        requests,
        process_batch,
        ["start"],
        enrich_refunds,
        compact_history,
    )


def refund_user_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct refunded order count per trademark, category, user and window."""
    return refund_table(
        replay(spark, data_dir, start_refund_requests, start_refund_window)
    ).read()
