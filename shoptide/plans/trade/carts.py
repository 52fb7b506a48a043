"""Cart additions, daily unique cart users, and matching of add-to-cart clicks to additions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.functions.values import epoch, sum_or_zero, whole_number
from shoptide.operators.daily import DailyCount
from shoptide.operators.joins import TimeRangeCondition, with_code_name
from shoptide.operators.skew import JoinSpec, salted_join
from shoptide.sources.app_log import (
    MILLIS_DIGITS,
    explode_section,
    filter_page_views,
    get_valid_records,
)
from shoptide.sources.changes import amount_field, fields, filter_by_table
from shoptide.sources.envelope import may_contain_json_string
from shoptide.streaming.daily_counts import start_daily_counts
from shoptide.streaming.event_time import JOIN_WAIT_SECONDS, drop_late, retention_filter
from shoptide.streaming.history import MicroBatch, start_with_history
from shoptide.streaming.tables import FileLog, ChangelogTable, SummaryTable
from shoptide.streaming.warehouse import Warehouse, replay

CLICK_TOLERANCE_MS = 2000
CART_USERS = DailyCount(["user_id"], lambda: {"cart_add_uu_ct": F.lit(True)})

CART_ADD_SCHEMA = (
    "msg_id bigint, id string, user_id string, sku_id string, cart_price decimal(16,2), "
    "sku_num bigint, sku_name string, is_checked string, create_time string, "
    "operate_time string, is_ordered string, order_time string, source_type string, "
    "dic_name string, source_id string, ts bigint"
)
CLICK_MATCH_SCHEMA = (
    "msg_id bigint, pos int, uid string, sku_id string, click_ts bigint, "
    "match_ct bigint, cart_msg_id bigint"
)


def cart_additions(changes: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Return cart inserts and quantity increases, with ``sku_num`` set to the quantity added."""
    quantity = whole_number("data.sku_num")
    quantity_delta = quantity - whole_number("old.sku_num")
    is_insert = F.col("type") == "insert"
    is_update = F.col("type") == "update"
    additions = (
        filter_by_table(changes, "cart_info")
        .filter(is_insert | (is_update & (quantity_delta > 0)))
        .select(
            "msg_id",
            *fields("id", "user_id", "sku_id"),
            amount_field("cart_price"),
            F.when(is_insert, quantity).otherwise(quantity_delta).alias("sku_num"),
            *fields("sku_name", "is_checked", "create_time", "operate_time"),
            *fields("is_ordered", "order_time", "source_type", "source_id"),
            "ts",
        )
    )
    return with_code_name(additions, code_lookup, "source_type", "dic_name")


def cart_add_log(warehouse: Warehouse) -> FileLog:
    return warehouse.json_log("dwd_trade_cart_add", CART_ADD_SCHEMA)


def start_cart_additions(warehouse: Warehouse) -> StreamingQuery:
    """Append cart additions from ``topic_db`` to the cart addition log."""
    additions = cart_additions(warehouse.changes(), warehouse.lookup("base_dic"))
    return warehouse.append("cart_additions", additions, cart_add_log(warehouse))


def cart_add_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart additions with the quantity added and the source type name."""
    return cart_add_log(replay(spark, data_dir, start_cart_additions)).read()


def get_cart_users(additions: DataFrame) -> DataFrame:
    return additions.filter("user_id IS NOT NULL").selectExpr(
        "msg_id", "user_id", "ts * 1000 AS ts"
    )


def cart_user_table(warehouse: Warehouse) -> SummaryTable:
    return warehouse.summary("dws_trade_cart_add_uu_window", "cart_add_uu_ct bigint")


def start_cart_user_window(
    warehouse: Warehouse, lateness: int | None = 2
) -> StreamingQuery:
    """Count daily unique users from the cart addition log."""
    return start_daily_counts(
        warehouse,
        "cart_user_window",
        get_cart_users(cart_add_log(warehouse).stream()),
        CART_USERS,
        cart_user_table(warehouse),
        lateness,
    )


def cart_user_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of daily unique add-to-cart users per window."""
    warehouse = replay(spark, data_dir, start_cart_additions, start_cart_user_window)
    return cart_user_table(warehouse).read()


def union_clicks_and_additions(
    log_messages: DataFrame, additions: DataFrame
) -> DataFrame:
    """Union add-to-cart clicks with cart additions. ``pos`` is non-null only for clicks."""
    records = get_valid_records(
        log_messages.filter(may_contain_json_string("cart_add")),
        "common.uid",
        "actions",
    )
    clicks = (
        explode_section(filter_page_views(records), "actions")
        .filter("element.action_id = 'cart_add'")
        .select(
            "msg_id",
            "pos",
            "common.uid",
            F.col("element.item").alias("sku_id"),
            F.coalesce(epoch("element.ts", MILLIS_DIGITS), "ts").alias("ts"),
        )
    )
    addition_events = additions.selectExpr(
        "msg_id", "user_id AS uid", "sku_id", "ts * 1000 AS ts"
    )
    return clicks.unionByName(addition_events, allowMissingColumns=True)


def match_clicks(events: DataFrame, reach_ms: int = CLICK_TOLERANCE_MS) -> DataFrame:
    """Return each click with the count and lowest message ID of its matching cart additions.

    Additions match on user and SKU within ``reach_ms`` of the click. They are pre-aggregated per
    second to limit join fan-out. ``events`` is read more than once.
    """
    join_keys = ["uid", "sku_id"]
    clicks = events.filter("pos IS NOT NULL").withColumnRenamed("ts", "click_ts")
    additions_per_second = (
        events.filter("pos IS NULL")
        .groupBy(*join_keys, "ts")
        .agg(F.count("*").alias("match_ct"), F.min("msg_id").alias("cart_msg_id"))
    )
    return (
        salted_join(
            JoinSpec(
                clicks,
                additions_per_second,
                join_keys,
                TimeRangeCondition("click_ts", "ts", reach_ms),
            ),
            "left",
        )
        .groupBy(clicks.columns)
        .agg(
            sum_or_zero("match_ct").alias("match_ct"),
            F.min("cart_msg_id").alias("cart_msg_id"),
        )
    )


def click_match_table(warehouse: Warehouse) -> ChangelogTable:
    name = "dwd_trade_cart_click_match"
    keys = ["msg_id", "pos"]
    return warehouse.layer(
        ChangelogTable, name, CLICK_MATCH_SCHEMA, keys=keys, searched_by=["click_ts"]
    )


def start_click_match(
    warehouse: Warehouse,
    reach_ms: int = CLICK_TOLERANCE_MS,
    lateness: int | None = JOIN_WAIT_SECONDS,
) -> StreamingQuery:
    """Match ``topic_log`` clicks to ``topic_db`` additions, updating matches as more arrive."""
    lateness = warehouse.limit(lateness)
    table = click_match_table(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        filter_by_key = batch.matching("uid", "sku_id")
        filter_by_time = batch.around("ts", reach_ms, "click_ts")
        events = batch.recall(batch.around("ts", 2 * reach_ms), filter_by_key)
        matches = filter_by_time(match_clicks(events, reach_ms))
        table.replace(
            lambda df: filter_by_key(filter_by_time(df)), matches, batch.batch_id
        )

    additions = cart_additions(warehouse.changes(), warehouse.lookup("base_dic"))
    events = union_clicks_and_additions(warehouse.topic("topic_log"), additions)
    on_time_events = drop_late(events, "ts", lateness, identity=["msg_id", "pos"])
    apply_retention = retention_filter("ts", lateness, 2 * reach_ms)
    return start_with_history(
        warehouse,
        "click_match",
        on_time_events,
        process_batch,
        ["ts"],
        retain=apply_retention,
    )


def cart_click_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each add-to-cart click with its match count; zero means no addition was recorded."""
    return click_match_table(replay(spark, data_dir, start_click_match)).read()
