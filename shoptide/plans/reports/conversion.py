"""Conversion reports: display click-through, cart abandonment and order outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide import codes
from shoptide.functions.clock import DAY_SECONDS, day_of_millis, local_date_from_seconds
from shoptide.functions.values import safe_divide, sum_or_zero, total
from shoptide.operators.joins import union_by_name
from shoptide.operators.ordered import min_after, with_running_aggregates
from shoptide.operators.scopes import max_event_time
from shoptide.plans.trade.carts import cart_additions
from shoptide.plans.trade.order_join import read_placed_lines
from shoptide.plans.trade.payments import get_successful_payments
from shoptide.sources.app_log import is_product_view, is_session_start, read_views
from shoptide.sources.changes import filter_status_transitions, read_changes
from shoptide.sources.tables import read_table
from shoptide.storage import materialize


def compute_click_through(page_views: DataFrame) -> DataFrame:
    """Compute SKU impressions, clicks and click rate per day, page, display type and position.

    An impression counts as clicked if the device's next view is that SKU's page, in the same session.
    """
    views = page_views.select(
        "common.mid",
        "ts",
        "msg_id",
        "page.page_id",
        F.filter("displays", lambda display: display["item_type"] == "sku_id").alias(
            "displays"
        ),
        F.when(is_product_view() & ~is_session_start(), F.col("page.item")).alias(
            "opened_sku"
        ),
    )
    view = F.struct("ts", "msg_id", "opened_sku")
    return (
        with_running_aggregates(
            materialize(views, "views"), ["mid"], ["ts", "msg_id"], next=min_after(view)
        )
        .select(
            day_of_millis("ts").alias("dt"),
            "page_id",
            "next.opened_sku",
            F.inline("displays"),
        )
        .groupBy("dt", "page_id", "display_type", "pos_id")
        .agg(
            F.count("*").alias("display_ct"),
            F.count_if(F.col("item") == F.col("opened_sku")).alias("click_ct"),
        )
        .withColumn("click_rate", safe_divide("click_ct", "display_ct"))
    )


def display_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily product click-through rate for each display position on a page."""
    page_fields = ("page.page_id", "page.last_page_id", "page.item", "page.item_type")
    return compute_click_through(read_views(spark, data_dir, *page_fields, "displays"))


def compute_cart_abandonment(
    additions: DataFrame, order_lines: DataFrame, patience: int = DAY_SECONDS
) -> DataFrame:
    """Compute cart abandonment counts and rates per day and source.

    An addition converts if its user orders the SKU in the same second or at most ``patience``
    seconds later. If that window is still open at the latest event time, an unconverted addition is
    pending and is excluded from the rate. Additions with a null user or SKU are dropped.
    """
    keys = ["user_id", "sku_id"]
    add_events = additions.groupBy(*keys, "ts", "source_type").agg(
        F.min("msg_id").alias("msg_id"), F.count("*").alias("add_ct")
    )
    order_events = order_lines.groupBy(*keys, F.col("od_ts").alias("ts")).agg(
        F.min("od_msg_id").alias("msg_id")
    )
    events = union_by_name(
        add_events.withColumn("is_order", F.lit(0)),
        order_events.withColumn("is_order", F.lit(1)),
    )
    events = materialize(events.dropna(subset=keys), "cart-events")
    next_order_ts = min_after(F.when(F.col("is_order") == 1, F.col("ts")))
    with_next_order = with_running_aggregates(
        events, keys, ["ts", "is_order", "msg_id"], order_ts=next_order_ts
    )

    deadline = F.col("ts") + patience
    unconverted_count = F.when(
        F.col("order_ts").isNull() | (F.col("order_ts") > deadline), F.col("add_ct")
    )
    is_expired = deadline < max_event_time(events, "ts")
    return (
        with_next_order.filter("is_order = 0")
        .groupBy(local_date_from_seconds("ts").alias("dt"), "source_type")
        .agg(
            F.sum("add_ct").alias("add_ct"),
            sum_or_zero(F.when(is_expired, unconverted_count)).alias("abandoned_ct"),
            sum_or_zero(F.when(~is_expired, unconverted_count)).alias("waiting_ct"),
        )
        .withColumn(
            "abandonment_rate",
            safe_divide("abandoned_ct", F.expr("add_ct - waiting_ct")),
        )
    )


def cart_abandonment_daily(
    spark: SparkSession, data_dir: str, patience: int = DAY_SECONDS
) -> DataFrame:
    """Return the daily share of cart additions not ordered within ``patience`` seconds, by source."""
    changes = read_changes(spark, data_dir)
    code_lookup = read_table(spark, data_dir, "base_dic")
    order_lines = read_placed_lines(spark, data_dir)
    return compute_cart_abandonment(
        cart_additions(changes, code_lookup), order_lines, patience
    )


def count_order_outcomes(
    order_lines: DataFrame, **orders_by_outcome: DataFrame
) -> DataFrame:
    """Aggregate order counts and amounts by order line date, overall and for each outcome.

    Each outcome is a DataFrame of ``order_id`` values. There is no cutoff for late outcomes.
    """
    orders = order_lines.groupBy(
        local_date_from_seconds("od_ts").alias("dt"), "order_id"
    ).agg(total("split_total_amount").alias("placed"))
    for name, outcome_orders in orders_by_outcome.items():
        outcome_flags = outcome_orders.select(
            "order_id", F.lit(True).alias(name)
        ).distinct()
        orders = orders.join(outcome_flags, "order_id", "left")
        orders = orders.withColumn(name, F.when(F.col(name), F.col("placed")))
    measures = []
    for name in ("placed", *orders_by_outcome):
        measures += [
            F.count(name).alias(f"{name}_ct"),
            total(name).alias(f"{name}_amount"),
        ]
    return orders.groupBy("dt").agg(*measures)


def order_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts and amounts of placed orders, and of those later paid or cancelled."""
    changes = read_changes(spark, data_dir)
    code_lookup = read_table(spark, data_dir, "base_dic")
    cancellations = filter_status_transitions(
        changes, "order_info", "order_status", codes.ORDER_CANCELLED
    )
    return count_order_outcomes(
        read_placed_lines(spark, data_dir),
        paid=get_successful_payments(changes, code_lookup, "left"),
        cancelled=cancellations.selectExpr("data.id AS order_id"),
    )
