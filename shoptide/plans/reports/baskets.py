"""End-of-day cart snapshots and frequently co-purchased SKUs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.functions.clock import local_date_from_seconds
from shoptide.functions.values import TOTAL_TYPE, amount, whole_number
from shoptide.operators.joins import union_by_name
from shoptide.operators.latest import latest_per_key
from shoptide.operators.skew import JoinSpec, salted_join, salted_lookup
from shoptide.plans.trade.order_join import read_placed_lines
from shoptide.sources.changes import (
    ROW_CHANGE_TYPES,
    field,
    fields,
    filter_by_table,
    read_changes,
)
from shoptide.storage import materialize

TOP_N = 10

_CART_MEASURES = ("entry_ct", "units", "cart_amount")


def _get_end_of_day_states(changes: DataFrame) -> DataFrame:
    """Return the latest state of each cart entry for every day on which it changed."""
    units = F.zeroifnull(whole_number(field("sku_num")))
    states = (
        filter_by_table(changes, "cart_info")
        .filter(F.col("type").isin(*ROW_CHANGE_TYPES) & field("id").isNotNull())
        .select(
            *fields("id", "sku_id", "user_id"),
            "ts",
            "msg_id",
            local_date_from_seconds("ts").alias("dt"),
            F.expr("type != 'delete' AND NOT data.is_ordered <=> '1' AS is_open"),
            F.lit(1).alias("entry_ct"),
            units.alias("units"),
            (F.zeroifnull(amount(field("cart_price"))) * units.cast("int")).alias(
                "cart_amount"
            ),
        )
    )
    return latest_per_key(states, ["id", "dt"], ["ts", "msg_id"])


def _compute_daily_deltas(states: DataFrame) -> DataFrame:
    """Compute the day-over-day change in each SKU's cart measures and distinct user count."""
    next_change_dt = F.lead("dt").over(Window.partitionBy("id").orderBy("dt"))
    deltas = (
        states.withColumn("until", next_change_dt)
        .filter("is_open")
        .selectExpr("*", "stack(2, dt, true, until, false) AS (day, enters)")
        .filter("day IS NOT NULL")
        .groupBy("sku_id", "user_id", F.col("day").alias("dt"))
        .agg(
            *[
                F.expr(f"sum(if(enters, {name}, -{name})) AS {name}")
                for name in _CART_MEASURES
            ]
        )
    )
    open_entries = F.sum("entry_ct").over(
        Window.partitionBy("sku_id", "user_id").orderBy("dt")
    )
    presence_delta = (open_entries > 0).cast("long") - (
        open_entries > F.col("entry_ct")
    ).cast("long")
    user_delta = F.when(F.col("user_id").isNotNull(), presence_delta).otherwise(0)
    sums = [F.sum(name).alias(name) for name in ("user_ct", *_CART_MEASURES)]
    return deltas.withColumn("user_ct", user_delta).groupBy("sku_id", "dt").agg(*sums)


def build_cart_snapshots(changes: DataFrame) -> DataFrame:
    """Aggregate open cart entries per SKU at the end of each day on which any cart changed.

    Snapshots are running sums of daily deltas, so only per-SKU totals need to be forward-filled.
    """
    states = materialize(_get_end_of_day_states(changes), "cart-states")
    # The unpartitioned window is safe: one row per calendar day, regardless of cart volume.
    days = (
        states.select("dt")
        .distinct()
        .withColumn("number", F.rank().over(Window.orderBy("dt")))
    )
    days = materialize(days, "cart-days")
    sku_window = Window.partitionBy("sku_id").orderBy("number")
    running_totals = {
        name: F.sum(name).over(sku_window) for name in ("user_ct", *_CART_MEASURES)
    }
    return (
        _compute_daily_deltas(states)
        .join(F.broadcast(days), "dt")
        .withColumns(
            {
                **running_totals,
                "next": F.lead("number", default=days.count() + 1).over(sku_window),
            }
        )
        .filter("entry_ct > 0")
        .withColumn("number", F.expr("explode(sequence(number, next - 1))"))
        .drop("dt")
        .join(F.broadcast(days), "number")
        .select(
            "dt",
            "sku_id",
            "entry_ct",
            "user_ct",
            "units",
            F.col("cart_amount").cast(TOTAL_TYPE),
        )
    )


def cart_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day cart totals per SKU."""
    return build_cart_snapshots(read_changes(spark, data_dir))


def _count_candidate_pairs(
    items: DataFrame, sku_stats: DataFrame, places: int
) -> DataFrame:
    """Compute the exact ``together_ct`` of every pair that could rank in a SKU's top ``places``.

    A SKU's largest basket is never fully expanded into pairs, so the cost of a wholesale order is
    linear in its lines. That basket adds one to each pair from other baskets that it also contains.
    Its remaining SKUs all tie, so only the first few by ID are candidates.
    """
    other_items = items.selectExpr("order_id", "sku_id AS other_sku_id")
    largest_baskets = sku_stats.selectExpr("sku_id", "largest AS order_id")
    remaining_items = materialize(
        items.join(largest_baskets, ["sku_id", "order_id"], "left_anti"), "items"
    )
    co_occurrences = salted_join(
        JoinSpec(remaining_items, other_items, ["order_id"])
    ).withColumn("met", F.lit(1))

    row_num = F.row_number().over(
        Window.partitionBy("order_id").orderBy("other_sku_id")
    )
    first_items = other_items.withColumn("place", row_num).filter(
        F.col("place") <= places + 1
    )
    first_skus = first_items.groupBy("order_id").agg(
        F.collect_list("other_sku_id").alias("firsts")
    )
    tied_pairs = salted_lookup(
        largest_baskets, materialize(first_skus, "firsts"), ["order_id"], "inner"
    ).selectExpr("sku_id", "explode(firsts) AS other_sku_id")
    counts = (
        union_by_name(co_occurrences, tied_pairs)
        .groupBy("sku_id", "other_sku_id")
        .agg(F.count("met").alias("met"))
    )
    pairs = materialize(counts.filter("sku_id != other_sku_id"), "pairs")
    return (
        salted_lookup(pairs, largest_baskets, ["sku_id"])
        .join(
            other_items.withColumn("in_largest", F.lit(1)),
            ["order_id", "other_sku_id"],
            "left",
        )
        .selectExpr(
            "sku_id", "other_sku_id", "met + coalesce(in_largest, 0) AS together_ct"
        )
    )


def rank_co_purchased_skus(order_lines: DataFrame, places: int = TOP_N) -> DataFrame:
    """Return the top ``places`` co-purchased SKUs for each SKU, ranked by shared order count."""
    items = materialize(
        order_lines.select("order_id", "sku_id").dropna().distinct(), "items"
    )
    basket_sizes = materialize(
        items.groupBy("order_id").agg(F.count("*").alias("size")), "baskets"
    )
    sku_stats = (
        salted_lookup(items, basket_sizes, ["order_id"])
        .groupBy("sku_id")
        .agg(
            F.count("*").alias("baskets"),
            F.max(F.struct("size", "order_id")).order_id.alias("largest"),
        )
    )
    sku_stats = materialize(sku_stats, "skus")

    rank_window = Window.partitionBy("sku_id").orderBy(
        F.desc("together_ct"), "other_sku_id"
    )
    ranked = _count_candidate_pairs(items, sku_stats, places).withColumn(
        "place", F.rank().over(rank_window)
    )
    top_pairs = materialize(
        ranked.filter(F.col("place") <= places).join(sku_stats, "sku_id"), "best-pairs"
    )
    other_sku_stats = sku_stats.selectExpr(
        "sku_id AS other_sku_id", "baskets AS other_baskets"
    )
    return salted_lookup(top_pairs, other_sku_stats, ["other_sku_id"]).selectExpr(
        "sku_id",
        "place",
        "other_sku_id",
        "together_ct",
        "together_ct / baskets AS confidence",
        f"together_ct / baskets / (other_baskets / {basket_sizes.count()}) AS lift",
    )


def sku_bought_together(
    spark: SparkSession, data_dir: str, places: int = TOP_N
) -> DataFrame:
    """Return the top ``places`` co-purchased SKUs for each SKU, with confidence and lift."""
    return rank_co_purchased_skus(read_placed_lines(spark, data_dir), places)
