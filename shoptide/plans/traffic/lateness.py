"""Estimate late-data loss by simulating how a live traffic summary handles each page view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.clock import WINDOW_MS, window_start
from shoptide.operators.daily import aggregate_per_window
from shoptide.operators.ordered import max_before, with_running_aggregates
from shoptide.plans.traffic.windows import TRAFFIC_DELAY_SECONDS, TRAFFIC_GRACE_SECONDS
from shoptide.sources.app_log import read_views
from shoptide.storage import materialize


def count_views_by_lateness(
    page_views: DataFrame,
    delay: int = TRAFFIC_DELAY_SECONDS,
    grace: int = TRAFFIC_GRACE_SECONDS,
) -> DataFrame:
    """Count the views per window that arrived on time, within the grace period, and after it.

    The watermark is computed per message, as the maximum event time of earlier arrivals minus
    ``delay`` seconds. Micro-batches advance their watermark less often, so the dropped count is an
    upper bound.
    """
    arrivals = materialize(page_views.select("msg_id", "ts"), "arrivals")
    with_latest_ts = with_running_aggregates(
        arrivals, [], ["msg_id"], latest_ts=max_before(F.col("ts"))
    )
    overdue_ms = F.col("latest_ts") - delay * 1000 - (window_start("ts") + WINDOW_MS)
    return aggregate_per_window(
        with_latest_ts.withColumn("overdue", F.coalesce(overdue_ms, F.lit(-1))),
        on_time_ct=F.count_if(F.col("overdue") < 0),
        grace_ct=F.count_if(F.col("overdue").between(0, grace * 1000 - 1)),
        dropped_ct=F.count_if(F.col("overdue") >= grace * 1000),
    )


def traffic_window_lateness(
    spark: SparkSession,
    data_dir: str,
    delay: int = TRAFFIC_DELAY_SECONDS,
    grace: int = TRAFFIC_GRACE_SECONDS,
) -> DataFrame:
    """Count the page views per window that a live summary accepts on time, accepts late or drops."""
    return count_views_by_lateness(read_views(spark, data_dir), delay, grace)
