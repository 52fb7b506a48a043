"""User registrations: events, windowed counts and cohort retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.functions.clock import day_of_millis, millis_of_text
from shoptide.functions.values import safe_divide
from shoptide.plans.traffic.windows import extract_logins
from shoptide.sources.app_log import read_views
from shoptide.sources.changes import filter_inserts, read_changes
from shoptide.streaming.event_time import tumble, with_event_time
from shoptide.streaming.tables import FileLog, SummaryTable
from shoptide.streaming.warehouse import Warehouse, replay

RETENTION_DAYS = 7


def registrations(changes_df: DataFrame) -> DataFrame:
    users_df = filter_inserts(changes_df, "user_info")
    return users_df.selectExpr("msg_id", "data.id AS user_id", "data.create_time", "ts")


def registration_log(warehouse: Warehouse) -> FileLog:
    schema = "msg_id bigint, user_id string, create_time string, ts bigint"
    return warehouse.json_log("dwd_user_register", schema)


def start_registrations(warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that appends registrations from ``topic_db`` to the registration log."""
    registrations_df = registrations(warehouse.changes())
    return warehouse.append(
        "registrations", registrations_df, registration_log(warehouse)
    )


def user_register_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user registrations, excluding bootstrap records for existing users."""
    return registration_log(replay(spark, data_dir, start_registrations)).read()


def _with_creation_time(users_df: DataFrame) -> DataFrame:
    """Parse ``create_time`` as the registration time, dropping rows where parsing fails."""
    parsed_df = users_df.select(
        "user_id", millis_of_text("create_time").alias("created")
    )
    return parsed_df.filter("created IS NOT NULL")


def count_registrations(users_df: DataFrame, lateness: int | None = None) -> DataFrame:
    return tumble(
        with_event_time(_with_creation_time(users_df), "created", lateness),
        register_ct=F.count("*"),
    )


def registration_table(warehouse: Warehouse) -> SummaryTable:
    return warehouse.summary("dws_user_user_register_window", "register_ct bigint")


def start_registration_window(
    warehouse: Warehouse, lateness: int | None = 2
) -> StreamingQuery:
    """Start a stream that counts events in the registration log per tumbling window."""
    counts_df = count_registrations(
        registration_log(warehouse).stream(), warehouse.limit(lateness)
    )
    write_batch = registration_table(warehouse).write
    return warehouse.each_batch("registration_window", counts_df, write_batch, "update")


def user_register_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registration counts, windowed by creation time."""
    warehouse = replay(spark, data_dir, start_registrations, start_registration_window)
    return registration_table(warehouse).read()


def compute_retention(
    users_df: DataFrame, logins_df: DataFrame, days: int = RETENTION_DAYS
) -> DataFrame:
    """Compute login retention per daily registration cohort, for day offsets 1 to ``days``."""
    cohorts_df = (
        _with_creation_time(users_df)
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(day_of_millis(F.min("created")).alias("cohort_dt"))
    )
    login_days_df = logins_df.groupBy(F.col("uid").alias("user_id")).agg(
        F.collect_set(day_of_millis("ts")).alias("login_days")
    )
    retained_counts = [
        F.count_if(F.array_contains("login_days", F.date_add("cohort_dt", offset)))
        for offset in range(1, days + 1)
    ]
    return (
        cohorts_df.join(login_days_df, "user_id", "left")
        .groupBy("cohort_dt")
        .agg(
            F.count("*").alias("cohort_size"), F.array(retained_counts).alias("returns")
        )
        .select("*", F.posexplode("returns").alias("index", "retained_ct"))
        .select(
            "cohort_dt",
            (F.col("index") + 1).alias("day_offset"),
            "cohort_size",
            "retained_ct",
            safe_divide("retained_ct", "cohort_size").alias("retention_rate"),
        )
    )


def register_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day 1 to day 7 login retention for each daily cohort of new users."""
    views_df = read_views(spark, data_dir, "common.uid", "page.last_page_id")
    return compute_retention(
        registrations(read_changes(spark, data_dir)), extract_logins(views_df)
    )
