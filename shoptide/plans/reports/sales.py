"""Sales reports by province, category, trademark, coupon and promotional activity.

Reports with several inputs union them and aggregate once, instead of joining one aggregate per
input.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.functions.clock import day_of_millis, local_date_from_seconds
from shoptide.functions.values import TOTAL_TYPE, safe_divide, total
from shoptide.operators.joins import enrich, union_by_name
from shoptide.plans.dimensions.products import with_product_group
from shoptide.plans.trade import coupons
from shoptide.plans.trade.order_join import read_placed_lines
from shoptide.plans.trade.refunds import refund_requests
from shoptide.plans.trade.sales import (
    LINE_AMOUNTS,
    compute_line_sales,
    extract_new_orders,
    with_province_name,
)
from shoptide.sources.changes import read_changes
from shoptide.sources.tables import LookupReader, read_table, make_lookup_reader
from shoptide.storage import materialize

CATEGORY_PATH = ("category1_id", "category2_id", "category3_id")


def rank_provinces(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    daily_totals = orders.groupBy(
        local_date_from_seconds("ts").alias("dt"), "province_id"
    ).agg(
        F.count("*").alias("order_count"), total("order_amount").alias("order_amount")
    )
    rank_window = Window.partitionBy("dt").orderBy(F.desc("order_amount"))
    cumulative_window = Window.partitionBy("province_id").orderBy("dt")
    return with_province_name(daily_totals, provinces).select(
        "dt",
        "province_id",
        "province_name",
        "order_count",
        "order_amount",
        F.rank().over(rank_window).alias("amount_rank"),
        F.sum("order_amount")
        .over(cumulative_window)
        .cast(TOTAL_TYPE)
        .alias("running_amount"),
    )


def province_daily_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by daily order amount and include their running totals."""
    provinces = read_table(spark, data_dir, "dim_base_province")
    return rank_provinces(extract_new_orders(read_changes(spark, data_dir)), provinces)


def roll_up_category_sales(
    order_lines: DataFrame, read_lookup: LookupReader
) -> DataFrame:
    """Roll up daily SKU sales by category hierarchy; ``depth`` is the number of levels grouped by.

    Sales are pre-aggregated to one row per SKU and day, so the row count is the distinct SKU count.
    """
    amount_sums = [total(name).alias(name) for name in LINE_AMOUNTS]
    sku_sales = (
        compute_line_sales(order_lines)
        .groupBy(day_of_millis("start").alias("dt"), "sku_id")
        .agg(*amount_sums)
    )
    for table, join_key, parent_key in (
        ("dim_sku_info", "sku_id", "category3_id"),
        ("dim_base_category3", "category3_id", "category2_id"),
        ("dim_base_category2", "category2_id", "category1_id"),
    ):
        sku_sales = enrich(
            sku_sales, read_lookup(table), join_key, {parent_key: parent_key}
        )
    grouping_sets = [
        ("dt", *CATEGORY_PATH[:depth]) for depth in range(len(CATEGORY_PATH) + 1)
    ]
    depth = len(CATEGORY_PATH) - F.bit_count(F.grouping_id())
    subsidy = F.col("activity_amount") + F.col("coupon_amount")
    return (
        sku_sales.groupingSets(grouping_sets, "dt", *CATEGORY_PATH)
        .agg(depth.alias("depth"), F.count("sku_id").alias("sku_ct"), *amount_sums)
        .select("dt", "depth", *CATEGORY_PATH, "sku_ct", *LINE_AMOUNTS)
        .withColumn("subsidy_rate", safe_divide(subsidy, "original_amount"))
    )


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales and discounts at every level of the category hierarchy."""
    order_lines = read_placed_lines(spark, data_dir)
    return roll_up_category_sales(order_lines, make_lookup_reader(spark, data_dir))


def summarize_trademark_sales(
    order_lines: DataFrame, refunds: DataFrame, read_lookup: LookupReader
) -> DataFrame:
    events = union_by_name(
        order_lines.selectExpr(
            "od_ts AS ts", "sku_id", "order_id", "user_id", "split_total_amount"
        ),
        refunds.selectExpr(
            "ts", "sku_id", "order_id AS refund_order", "user_id AS refund_user"
        ),
    )
    daily_totals = (
        with_product_group(materialize(events, "trade"), read_lookup)
        .groupBy(local_date_from_seconds("ts").alias("dt"), "trademark_id")
        .agg(
            F.count_distinct("order_id").alias("order_ct"),
            F.count_distinct("user_id").alias("buyer_ct"),
            total("split_total_amount").alias("order_amount"),
            F.count_distinct("refund_order").alias("refund_order_ct"),
            F.count_distinct("refund_user").alias("refund_user_ct"),
        )
    )
    column_mapping = {"trademark_name": "tm_name"}
    enriched = enrich(
        daily_totals, read_lookup("dim_base_trademark"), "trademark_id", column_mapping
    )
    return enriched.select(
        "dt", "trademark_id", *column_mapping, *daily_totals.columns[2:]
    )


def trademark_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders, buyers, sales and refunds per trademark."""
    read_lookup = make_lookup_reader(spark, data_dir)
    refunds = refund_requests(read_changes(spark, data_dir), read_lookup("base_dic"))
    return summarize_trademark_sales(
        read_placed_lines(spark, data_dir), refunds, read_lookup
    )


def summarize_coupon_usage(changes: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Count the coupons that reached each lifecycle stage and sum their discounts, per ``coupon_id``."""
    stage_conditions = {
        "get_ct": coupons.is_claimed(),
        "order_ct": coupons.is_applied(),
        "pay_ct": coupons.is_redeemed(),
    }
    issued_coupons = (
        coupons.filter_coupon_changes(changes)
        .groupBy("data.coupon_id", "data.id")
        .agg(
            *[
                F.bool_or(condition).alias(name)
                for name, condition in stage_conditions.items()
            ]
        )
        .filter(" OR ".join(stage_conditions))
    )
    line_amounts = order_lines.select(
        "coupon_id", "split_coupon_amount", "split_original_amount"
    )
    return (
        union_by_name(issued_coupons, line_amounts)
        .filter("coupon_id IS NOT NULL")
        .groupBy("coupon_id")
        .agg(
            *[
                F.count(F.when(F.col(name), F.col("id"))).alias(name)
                for name in stage_conditions
            ],
            total("split_coupon_amount").alias("coupon_amount"),
            total("split_original_amount").alias("original_amount"),
        )
        .withColumn("subsidy_rate", safe_divide("coupon_amount", "original_amount"))
    )


def coupon_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coupon's claimed, applied and redeemed counts, and its subsidy rate."""
    order_lines = read_placed_lines(spark, data_dir, with_discounts=True)
    return summarize_coupon_usage(read_changes(spark, data_dir), order_lines)


def summarize_activity_subsidies(order_lines: DataFrame) -> DataFrame:
    """Aggregate order lines per activity and rule.

    A line with several activities is attributed to the last one.
    """
    return (
        order_lines.filter("activity_id IS NOT NULL")
        .groupBy("activity_id", "activity_rule_id")
        .agg(
            F.count_distinct("order_id").alias("order_ct"),
            F.count("*").alias("line_ct"),
            total("split_activity_amount").alias("activity_amount"),
            total("split_original_amount").alias("original_amount"),
        )
        .withColumn("subsidy_rate", safe_divide("activity_amount", "original_amount"))
    )


def activity_subsidy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales and subsidy rate of each promotional activity."""
    return summarize_activity_subsidies(
        read_placed_lines(spark, data_dir, with_discounts=True)
    )
