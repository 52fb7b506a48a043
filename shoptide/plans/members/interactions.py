"""Favourites and product reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptide.operators.joins import with_code_name
from shoptide.sources.changes import field, fields, filter_inserts
from shoptide.streaming.tables import FileLog
from shoptide.streaming.warehouse import Warehouse, replay

FAVOURITE_SCHEMA = "msg_id bigint, id string, user_id string, sku_id string, create_time string, ts bigint"
REVIEW_SCHEMA = (
    "msg_id bigint, id string, user_id string, sku_id string, order_id string, "
    "create_time string, appraise_code string, appraise_name string, ts bigint"
)


def favourites(changes_df: DataFrame) -> DataFrame:
    """Extract add-to-favourites events, including favourites that were later removed."""
    columns = fields("id", "user_id", "sku_id", "create_time")
    return filter_inserts(changes_df, "favor_info").select("msg_id", *columns, "ts")


def favourite_log(warehouse: Warehouse) -> FileLog:
    return warehouse.json_log("dwd_interaction_favor_add", FAVOURITE_SCHEMA)


def start_favourites(warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that appends new favourites from ``topic_db`` to the favourite log."""
    return warehouse.append(
        "favourites", favourites(warehouse.changes()), favourite_log(warehouse)
    )


def favor_add_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all add-to-favourites events."""
    return favourite_log(replay(spark, data_dir, start_favourites)).read()


def reviews(changes_df: DataFrame, code_lookup_df: DataFrame) -> DataFrame:
    """Extract new reviews whose rating code exists in the lookup table."""
    reviews_df = filter_inserts(changes_df, "comment_info").select(
        "msg_id",
        *fields("id", "user_id", "sku_id", "order_id", "create_time"),
        field("appraise").alias("appraise_code"),
        "ts",
    )
    return with_code_name(reviews_df, code_lookup_df, "appraise_code", "appraise_name")


def review_log(warehouse: Warehouse) -> FileLog:
    return warehouse.json_log("dwd_interaction_comment", REVIEW_SCHEMA)


def start_reviews(warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that appends new reviews from ``topic_db`` to the review log."""
    reviews_df = reviews(warehouse.changes(), warehouse.lookup("base_dic"))
    return warehouse.append("reviews", reviews_df, review_log(warehouse))


def comment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new product reviews enriched with their rating names."""
    return review_log(replay(spark, data_dir, start_reviews)).read()
