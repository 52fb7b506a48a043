"""Bounce detection: find session starts with no second page view before the timeout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.operators.ordered import min_after, with_running_aggregates
from shoptide.plans.traffic.log_split import (
    PAGE_RECORD_SCHEMA,
    page_log,
    start_page_log,
)
from shoptide.plans.traffic.unique_visitors import VISIT_COLUMNS
from shoptide.sources.app_log import is_session_start
from shoptide.streaming.event_time import drop_late, retention_filter
from shoptide.streaming.history import MicroBatch, start_with_history
from shoptide.streaming.tables import ChangelogTable
from shoptide.streaming.waits import TimeoutSpec
from shoptide.streaming.warehouse import Warehouse, replay

BOUNCE_TIMEOUT_MS = 15_000


def _build_view_timeline(page_views: DataFrame) -> DataFrame:
    """Return page view times per device. Only session starts keep their record, as ``entry``."""
    entry = F.when(is_session_start(), F.struct("common", "page"))
    return page_views.select("common.mid", "ts", "msg_id", entry.alias("entry"))


def _flag_bounces(timeline: DataFrame, patience_ms: int) -> DataFrame:
    view = F.struct("ts", "msg_id", F.col("entry").isNull().alias("continues"))
    with_next_view = with_running_aggregates(
        timeline, ["mid"], ["ts", "msg_id"], next=min_after(view)
    )
    session_continues = F.col("next.continues") & (
        F.col("next.ts") - F.col("ts") < patience_ms
    )
    return with_next_view.filter("entry IS NOT NULL").select(
        "msg_id",
        "entry.*",
        "ts",
        (~session_continues.eqNullSafe(True)).alias("bounced"),
    )


def get_session_starts(
    page_views: DataFrame, patience_ms: int = BOUNCE_TIMEOUT_MS
) -> DataFrame:
    """Return the page views that start a session, each with a ``bounced`` flag.

    A session start is a bounce unless the device's next view continues the session and occurs less
    than ``patience_ms`` later. ``page_views`` is read more than once.
    """
    return _flag_bounces(_build_view_timeline(page_views), patience_ms)


def bounce_log(warehouse: Warehouse) -> ChangelogTable:
    table_options = {"file_format": "json", "keys": ["msg_id"], "searched_by": ["ts"]}
    return warehouse.layer(
        ChangelogTable,
        "dwd_traffic_user_jump_detail",
        PAGE_RECORD_SCHEMA,
        **table_options,
    )


def start_bounces(
    warehouse: Warehouse, lateness: int | None = 2, patience_ms: int = BOUNCE_TIMEOUT_MS
) -> StreamingQuery:
    """Start the query that detects bounces in the page log and appends them to the bounce log.

    A live run emits a bounce once event time passes its timeout, so no further event from that
    device is needed. Without a lateness limit, a single-page session is emitted immediately and
    retracted if its second page view arrives in a later batch.
    """
    lateness = warehouse.limit(lateness)
    timeout = (
        None if lateness is None else TimeoutSpec("ts", patience_ms + lateness * 1000)
    )
    table = bounce_log(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        # A page view can only affect session starts shortly before it on the same device.
        timeline = batch.recall(
            batch.around("ts", 2 * patience_ms), batch.matching("mid")
        )
        bounces = _flag_bounces(timeline, patience_ms).filter("bounced").drop("bounced")
        if timeout:
            bounces = bounces.filter(F.col("ts") + timeout.length <= batch.now)
        time_filter = batch.around("ts", patience_ms)
        device_filter = batch.matching("mid", stored_keys=["common.mid"])
        table.replace(
            lambda df: device_filter(time_filter(df)),
            time_filter(bounces),
            batch.batch_id,
        )

    return start_with_history(
        warehouse,
        "bounces",
        drop_late(
            _build_view_timeline(page_log(warehouse).stream()),
            "ts",
            lateness,
            identity=["msg_id"],
        ),
        process_batch,
        searched_by=["ts"],
        retain=retention_filter("ts", lateness, 2 * patience_ms),
        wait=timeout,
    )


def bounce_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session start that bounced."""
    warehouse = replay(spark, data_dir, start_page_log, start_bounces)
    return bounce_log(warehouse).read().select("msg_id", "common.mid", *VISIT_COLUMNS)
