"""Daily user and product engagement reports that combine the app log with database changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide import codes
from shoptide.functions.clock import day_of_millis, local_date_from_seconds
from shoptide.functions.values import sum_or_zero
from shoptide.functions.words import Splitter, script_runs
from shoptide.operators.joins import enrich, union_by_name
from shoptide.plans.members.interactions import favourites, reviews
from shoptide.plans.search.keywords import read_searches
from shoptide.plans.trade.buyers import get_ordering_users, get_paying_users
from shoptide.plans.trade.carts import cart_additions, get_cart_users
from shoptide.plans.trade.order_join import (
    placed_lines,
    read_order_join_inputs,
    read_placed_lines,
)
from shoptide.plans.trade.payments import paid_lines, get_successful_payments
from shoptide.sources.app_log import (
    is_product_view,
    filter_page_views,
    read_views,
    get_valid_records,
)
from shoptide.sources.changes import read_changes
from shoptide.sources.envelope import may_contain_json_string
from shoptide.sources.tables import read_table

_PAGE_ITEM_FIELDS = ("page.page_id", "page.item", "page.item_type")

FUNNEL_STAGES = ("home", "detail", "cart", "order", "pay")
SKU_MEASURES = (
    "display_ct",
    "view_ct",
    "favor_ct",
    "cart_units",
    "order_units",
    "comment_ct",
    "good_comment_ct",
)


def compute_funnel(
    page_views: DataFrame,
    additions: DataFrame,
    order_lines: DataFrame,
    payment_lines: DataFrame,
) -> DataFrame:
    """Count distinct users per day at each funnel stage, and those who reached all five that day."""
    page_stage = (
        "CASE page.page_id WHEN 'home' THEN 'home' WHEN 'good_detail' THEN 'detail' END"
    )
    stage_events = union_by_name(
        page_views.selectExpr(
            "common.uid AS user_id", "ts", f"{page_stage} AS stage"
        ).dropna(),
        get_cart_users(additions).withColumn("stage", F.lit("cart")),
        get_ordering_users(order_lines).withColumn("stage", F.lit("order")),
        get_paying_users(payment_lines).withColumn("stage", F.lit("pay")),
    )
    user_days = stage_events.groupBy(day_of_millis("ts").alias("dt"), "user_id").agg(
        *[F.bool_or(F.col("stage") == stage).alias(stage) for stage in FUNNEL_STAGES]
    )
    return user_days.groupBy("dt").agg(
        *[F.count_if(stage).alias(f"{stage}_users") for stage in FUNNEL_STAGES],
        F.count_if(F.least(*FUNNEL_STAGES)).alias("all_stage_users"),
    )


def user_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily user counts per funnel stage: home, product view, add to cart, order and payment."""
    changes = read_changes(spark, data_dir)
    code_lookup = read_table(spark, data_dir, "base_dic")
    join_inputs = read_order_join_inputs(spark, data_dir)
    return compute_funnel(
        read_views(spark, data_dir, "common.uid", "page.page_id"),
        cart_additions(changes, code_lookup),
        placed_lines(join_inputs),
        paid_lines(join_inputs, get_successful_payments(changes, code_lookup)),
    )


def compute_sku_engagement(
    page_views: DataFrame,
    changes: DataFrame,
    code_lookup: DataFrame,
    order_lines: DataFrame,
) -> DataFrame:
    """Compute daily engagement measures per SKU, scanning the app log only once."""

    def build_exposure(sku: Column, display_count: int, view_count: int) -> Column:
        counts = F.lit(display_count).alias("display_ct"), F.lit(view_count).alias(
            "view_ct"
        )
        return F.struct(sku.alias("sku_id"), *counts)

    impressions = F.transform(
        F.coalesce("displays", F.array()),
        lambda display: F.when(
            display["item_type"] == "sku_id", build_exposure(display["item"], 1, 0)
        ),
    )
    product_views = F.array(
        F.when(is_product_view(), build_exposure(F.col("page.item"), 0, 1))
    )
    app_events = page_views.select(
        day_of_millis("ts").alias("dt"), F.inline(F.concat(impressions, product_views))
    )
    good_review_expr = f"int(appraise_code = '{codes.RATING_GOOD}') AS good_comment_ct"
    db_events = union_by_name(
        favourites(changes).selectExpr("ts", "sku_id", "1 AS favor_ct"),
        cart_additions(changes, code_lookup).selectExpr(
            "ts", "sku_id", "sku_num AS cart_units"
        ),
        order_lines.selectExpr("od_ts AS ts", "sku_id", "sku_num AS order_units"),
        reviews(changes, code_lookup).selectExpr(
            "ts", "sku_id", "1 AS comment_ct", good_review_expr
        ),
    )
    return (
        union_by_name(
            app_events, db_events.withColumn("dt", local_date_from_seconds("ts"))
        )
        .filter("sku_id IS NOT NULL")
        .groupBy("dt", "sku_id")
        .agg(*[sum_or_zero(name).alias(name) for name in SKU_MEASURES])
    )


def sku_engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily impressions, views, favourites, cart units, ordered units and reviews per SKU."""
    return compute_sku_engagement(
        read_views(
            spark, data_dir, *_PAGE_ITEM_FIELDS, "displays.item", "displays.item_type"
        ),
        read_changes(spark, data_dir),
        read_table(spark, data_dir, "base_dic"),
        read_placed_lines(spark, data_dir),
    )


def count_words_by_source(
    searches: DataFrame,
    page_views: DataFrame,
    skus: DataFrame,
    additions: DataFrame,
    order_lines: DataFrame,
    tokenize: Splitter = script_runs,
) -> DataFrame:
    """Count keywords per day in searches and in the names of clicked, added and ordered products.

    Texts are aggregated before tokenization, so a best seller's name is tokenized once per day
    and source.
    """
    clicks = (
        page_views.filter(is_product_view())
        .groupBy(day_of_millis("ts").alias("dt"), F.col("page.item").alias("sku_id"))
        .count()
    )

    def count_texts(df: DataFrame, day: Column, text_col: str) -> DataFrame:
        return df.groupBy(day.alias("dt"), F.col(text_col).alias("text")).count()

    counts_by_source = {
        "SEARCH": count_texts(searches, day_of_millis("ts"), "phrase"),
        "CLICK": enrich(clicks, skus, "sku_id", {"text": "sku_name"}),
        "CART": count_texts(additions, local_date_from_seconds("ts"), "sku_name"),
        "ORDER": count_texts(order_lines, local_date_from_seconds("od_ts"), "sku_name"),
    }
    return (
        union_by_name(
            *[
                df.withColumn("source", F.lit(source))
                for source, df in counts_by_source.items()
            ]
        )
        .withColumn("keyword", F.explode(tokenize(F.col("text"))))
        .groupBy("dt", "source", "keyword")
        .agg(F.sum("count").alias("keyword_count"))
    )


def keyword_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily keyword counts by source: searches, product clicks, cart additions and orders."""
    product_page_logs = read_table(spark, data_dir, "topic_log").filter(
        may_contain_json_string("good_detail")
    )
    return count_words_by_source(
        read_searches(spark, data_dir),
        filter_page_views(get_valid_records(product_page_logs, *_PAGE_ITEM_FIELDS)),
        read_table(spark, data_dir, "dim_sku_info"),
        cart_additions(
            read_changes(spark, data_dir), read_table(spark, data_dir, "base_dic")
        ),
        read_placed_lines(spark, data_dir),
    )
