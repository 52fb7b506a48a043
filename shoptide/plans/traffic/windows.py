"""Ten-second tumbling window aggregates: traffic by segment, key page visitors and logins."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.functions.clock import DAY_MS, start_of_day_millis
from shoptide.functions.values import sum_or_zero, whole_number
from shoptide.operators.daily import DailyCount
from shoptide.plans.traffic.bounces import bounce_log, start_bounces
from shoptide.plans.traffic.log_split import page_log, start_page_log
from shoptide.plans.traffic.unique_visitors import (
    start_unique_visitors,
    unique_visitor_log,
)
from shoptide.sources.app_log import is_session_start
from shoptide.streaming.daily_counts import start_daily_counts
from shoptide.streaming.event_time import tumble, with_event_time
from shoptide.streaming.tables import SummaryTable, sign_of
from shoptide.streaming.warehouse import Warehouse, replay

TRAFFIC_DELAY_SECONDS = 15
TRAFFIC_GRACE_SECONDS = 2
RETURNING_USER_GAP_MS = 7 * DAY_MS

KEY_PAGES = ("home", "good_detail")
TRAFFIC_DIMENSIONS = ("vc", "ch", "ar", "is_new")
TRAFFIC_MEASURES = ("uv_ct", "sv_ct", "pv_ct", "dur_sum", "uj_ct")


def build_traffic_facts(
    page_views: DataFrame,
    unique_visits: DataFrame,
    bounces: DataFrame,
    lateness: int | None = None,
) -> DataFrame:
    """Union page views, unique visits and bounces into one fact table of additive measures.

    Each input gets its own watermark. Spark uses the minimum, so a window stays open for
    bounces, which lag the page views by the bounce timeout.
    """

    def to_facts(records: DataFrame, **measures: Column) -> DataFrame:
        facts = records.select(
            "common",
            "ts",
            *[
                measures.get(name, F.lit(0)).cast("long").alias(name)
                for name in TRAFFIC_MEASURES
            ],
        )
        return with_event_time(facts, "ts", lateness)

    duration = whole_number("page.during_time")
    inputs = [
        to_facts(
            page_views, pv_ct=F.lit(1), sv_ct=is_session_start(), dur_sum=duration
        ),
        to_facts(unique_visits, uv_ct=F.lit(1)),
        to_facts(bounces, uj_ct=sign_of(bounces)),
    ]
    return reduce(DataFrame.unionByName, inputs)


def aggregate_traffic(facts: DataFrame) -> DataFrame:
    flattened = facts.select("*", *[f"common.{name}" for name in TRAFFIC_DIMENSIONS])
    return tumble(
        flattened,
        TRAFFIC_DIMENSIONS,
        **{name: sum_or_zero(name) for name in TRAFFIC_MEASURES},
    )


def traffic_table(warehouse: Warehouse) -> SummaryTable:
    return warehouse.summary(
        "dws_traffic_vc_ch_ar_is_new_page_view_window",
        "vc string, ch string, ar string, is_new string, "
        "uv_ct bigint, sv_ct bigint, pv_ct bigint, dur_sum bigint, uj_ct bigint",
        keys=TRAFFIC_DIMENSIONS,
    )


def start_traffic_window(
    warehouse: Warehouse,
    lateness: int | None = TRAFFIC_DELAY_SECONDS + TRAFFIC_GRACE_SECONDS,
) -> StreamingQuery:
    """Start a query that aggregates the page, unique-visitor and bounce logs by segment."""
    logs = (page_log, unique_visitor_log, bounce_log)
    facts = build_traffic_facts(
        *[log(warehouse).stream() for log in logs], warehouse.limit(lateness)
    )
    write_batch = traffic_table(warehouse).write
    return warehouse.each_batch(
        "traffic_window", aggregate_traffic(facts), write_batch, "update"
    )


def traffic_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors, sessions, views, dwell time and bounces per segment and window."""
    detail_jobs = (start_unique_visitors, start_bounces)
    warehouse = replay(
        spark, data_dir, start_page_log, detail_jobs, start_traffic_window
    )
    return traffic_table(warehouse).read()


def filter_key_page_views(page_views: DataFrame) -> DataFrame:
    """Return views of the home page and product pages."""
    views = page_views.select("msg_id", "common.mid", "page.page_id", "ts")
    return views.filter(F.col("page_id").isin(*KEY_PAGES))


def _key_page_measures() -> dict[str, Column]:
    return {f"{page}_uv_ct": F.col("page_id") == page for page in KEY_PAGES}


# Count each device once per day for each key page.
KEY_PAGE_VISITORS = DailyCount(["mid", "page_id"], _key_page_measures)


def key_page_table(warehouse: Warehouse) -> SummaryTable:
    schema = "home_uv_ct bigint, good_detail_uv_ct bigint"
    return warehouse.summary("dws_traffic_page_view_window", schema)


def start_key_page_window(
    warehouse: Warehouse, lateness: int | None = 10
) -> StreamingQuery:
    """Start a query that counts daily unique home and product page visitors from the page log."""
    return start_daily_counts(
        warehouse,
        "key_page_window",
        filter_key_page_views(page_log(warehouse).stream()),
        KEY_PAGE_VISITORS,
        key_page_table(warehouse),
        lateness,
    )


def home_detail_visitor_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily unique visitor counts for the home page and product pages, per window."""
    return key_page_table(
        replay(spark, data_dir, start_page_log, start_key_page_window)
    ).read()


def extract_logins(page_views: DataFrame) -> DataFrame:
    """Return views with a user ID that start a session or directly follow the login page."""
    is_login = is_session_start() | (F.col("page.last_page_id") == "login")
    return (
        page_views.filter(is_login)
        .select("msg_id", "common.uid", "ts")
        .filter("uid IS NOT NULL")
    )


def _login_measures() -> dict[str, Column]:
    is_returning = (
        F.col("ts") - start_of_day_millis("previous_dt") > RETURNING_USER_GAP_MS
    )
    return {"back_ct": is_returning, "uu_ct": F.lit(True)}


# Count each user once per day, and as returning if their previous login day began over a week ago.
LOGGED_IN_USERS = DailyCount(["uid"], _login_measures, looks_back=True)


def login_table(warehouse: Warehouse) -> SummaryTable:
    return warehouse.summary(
        "dws_user_user_login_window", "back_ct bigint, uu_ct bigint"
    )


def start_login_window(
    warehouse: Warehouse, lateness: int | None = 2
) -> StreamingQuery:
    """Start a query that counts daily logged-in and returning users from the page log."""
    return start_daily_counts(
        warehouse,
        "login_window",
        extract_logins(page_log(warehouse).stream()),
        LOGGED_IN_USERS,
        login_table(warehouse),
        lateness,
    )


def user_login_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-window counts of daily unique logged-in users and users returning after a week."""
    return login_table(
        replay(spark, data_dir, start_page_log, start_login_window)
    ).read()
