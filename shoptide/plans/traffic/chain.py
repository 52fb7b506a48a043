"""The end-to-end traffic pipeline, from the raw log to the summary tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.clock import day_of_millis, date_from_time_string
from shoptide.functions.values import whole_number
from shoptide.plans.search.keywords import keyword_table, start_keyword_window
from shoptide.plans.traffic import windows
from shoptide.plans.traffic.bounces import bounce_log, start_bounces
from shoptide.plans.traffic.log_split import page_log, start_log_split
from shoptide.plans.traffic.unique_visitors import (
    start_unique_visitors,
    unique_visitor_log,
)
from shoptide.streaming.drill import layer_totals, replay_with_restart
from shoptide.streaming.warehouse import Warehouse

TRAFFIC_CHAIN = (
    start_log_split,
    (
        start_unique_visitors,
        start_bounces,
        start_keyword_window,
        windows.start_key_page_window,
        windows.start_login_window,
    ),
    windows.start_traffic_window,
)


def traffic_layer_totals(warehouse: Warehouse) -> DataFrame:
    """Return daily control totals for reconciling the stored traffic layers with each other."""
    event_day = day_of_millis("ts")
    window_day = date_from_time_string("stt")
    is_new = (F.col("common.is_new") == "1").cast("long")
    key_page_visitors = F.col("home_uv_ct") + F.col("good_detail_uv_ct")
    return layer_totals(
        log_page_detail=(
            page_log(warehouse).read(),
            event_day,
            whole_number("page.during_time"),
        ),
        unique_visitor_detail=(unique_visitor_log(warehouse).read(), event_day, is_new),
        bounce_detail=(bounce_log(warehouse).read(), event_day, is_new),
        keyword_window=(
            keyword_table(warehouse).read(),
            window_day,
            F.col("keyword_count"),
        ),
        traffic_window=(
            windows.traffic_table(warehouse).read(),
            window_day,
            F.col("pv_ct"),
        ),
        home_detail_visitor_window=(
            windows.key_page_table(warehouse).read(),
            window_day,
            key_page_visitors,
        ),
        user_login_window=(
            windows.login_table(warehouse).read(),
            window_day,
            F.col("uu_ct"),
        ),
    )


def traffic_layers_run(
    spark: SparkSession, data_dir: str, stop_at: float = 0.5
) -> DataFrame:
    """Run the traffic pipeline across a restart and return each layer's daily totals."""
    warehouse = replay_with_restart(
        spark, data_dir, "topic_log", *TRAFFIC_CHAIN, stop_at=stop_at
    )
    return traffic_layer_totals(warehouse)
