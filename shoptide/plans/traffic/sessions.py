"""Visitor behavior metrics: sessions, page transitions and channel quality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.functions.clock import day_of_millis
from shoptide.functions.values import safe_divide, sum_or_zero, whole_number
from shoptide.operators.ordered import min_before, with_running_aggregates, sum_before
from shoptide.plans.traffic.bounces import get_session_starts
from shoptide.plans.traffic.new_visitors import read_repaired_views
from shoptide.plans.traffic.unique_visitors import get_unique_visits
from shoptide.plans.traffic.windows import TRAFFIC_MEASURES, build_traffic_facts
from shoptide.sources.app_log import is_session_start, read_views
from shoptide.storage import materialize

_TRANSITION_FIELDS = ("page.last_page_id", "page.page_id")


def sessionize(page_views: DataFrame) -> DataFrame:
    """Group each device's page views into sessions, splitting at session starts in event order.

    Views before a device's first session start form a separate session whose start was lost.
    """
    views = page_views.select(
        "common.mid",
        "ts",
        "msg_id",
        "page.page_id",
        whole_number("page.during_time").alias("during_time"),
        is_session_start().cast("long").alias("opens"),
    )
    running_aggregates = with_running_aggregates(
        materialize(views, "views"),
        ["mid"],
        ["ts", "msg_id"],
        opened=sum_before(F.col("opens")),
        first=min_before(F.struct("ts", "msg_id", "opens")),
    )
    session_no = F.coalesce(F.expr("1 + opened + opens - first.opens"), F.lit(1))
    sort_key = F.struct("ts", "msg_id")
    return running_aggregates.groupBy("mid", session_no.alias("session_no")).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.min_by("page_id", sort_key).alias("entry_page"),
        F.max_by("page_id", sort_key).alias("exit_page"),
        F.count("*").alias("page_ct"),
        sum_or_zero("during_time").alias("dur_sum"),
    )


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session, with its entry page, exit page, page count and duration."""
    return sessionize(
        read_views(spark, data_dir, *_TRANSITION_FIELDS, "page.during_time")
    )


def count_page_transitions(page_views: DataFrame) -> DataFrame:
    """Count views and devices per day and page transition.

    ``share`` is the transition's fraction of that day's transitions from the same source page.
    """
    transitions = page_views.groupBy(
        day_of_millis("ts").alias("dt"), *_TRANSITION_FIELDS
    ).agg(
        F.count("*").alias("view_ct"),
        F.count_distinct("common.mid").alias("visitor_ct"),
    )
    outgoing_total = F.sum("view_ct").over(Window.partitionBy("dt", "last_page_id"))
    return transitions.withColumn("share", safe_divide("view_ct", outgoing_total))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily page-to-page transition counts and shares."""
    return count_page_transitions(read_views(spark, data_dir, *_TRANSITION_FIELDS))


def compute_channel_quality(facts: DataFrame) -> DataFrame:
    """Sum traffic by day, channel and new-visitor flag, then derive ratios from the totals."""
    totals = facts.groupBy(
        day_of_millis("ts").alias("dt"), "common.ch", "common.is_new"
    ).agg(*[sum_or_zero(name).alias(name) for name in TRAFFIC_MEASURES])
    return totals.withColumns(
        {
            "bounce_rate": safe_divide("uj_ct", "sv_ct"),
            "pages_per_session": safe_divide("pv_ct", "sv_ct"),
            "seconds_per_session": safe_divide(F.col("dur_sum") / 1000, "sv_ct"),
        }
    )


def channel_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bounce rate and session depth per channel, for new and returning visitors."""
    required_fields = ("common.ch", "page.last_page_id", "page.during_time")
    views = read_repaired_views(spark, data_dir, *required_fields)
    bounces = get_session_starts(views).filter("bounced")
    return compute_channel_quality(
        build_traffic_facts(views, get_unique_visits(views), bounces)
    )
