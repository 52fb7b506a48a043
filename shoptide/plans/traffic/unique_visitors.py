"""Deduplication of session starts by device and day, the basis for unique-visitor counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.functions.clock import DAY_SECONDS, day_of_millis, day_window
from shoptide.plans.traffic.log_split import (
    PAGE_RECORD_SCHEMA,
    page_log,
    start_page_log,
)
from shoptide.sources.app_log import is_session_start
from shoptide.storage import cached
from shoptide.streaming.event_time import EVENT_TIME, with_event_time
from shoptide.streaming.tables import BATCH_COLUMN, AppendTable, SnapshotTable
from shoptide.streaming.warehouse import Warehouse, replay

VISIT_COLUMNS = (
    "common.uid",
    "common.vc",
    "common.ch",
    "common.ar",
    "common.is_new",
    "page.page_id",
    "ts",
)


def _get_first_session_starts(
    page_views: DataFrame, lateness: int | None, *extra_aggs: Column
) -> DataFrame:
    session_starts = with_event_time(
        page_views.filter(is_session_start()), "ts", lateness
    )
    return session_starts.groupBy("common.mid", day_window(EVENT_TIME)).agg(
        F.min_by(F.struct("msg_id", "common", "page", "ts"), "msg_id").alias("record"),
        *extra_aggs,
    )


def get_unique_visits(page_views: DataFrame) -> DataFrame:
    """Return the page record of the first session start per device and day, by arrival order."""
    return _get_first_session_starts(page_views, None).select("record.*")


def unique_visitor_log(warehouse: Warehouse) -> AppendTable:
    name = "dwd_traffic_unique_visitor_detail"
    return warehouse.layer(AppendTable, name, PAGE_RECORD_SCHEMA, file_format="json")


def start_unique_visitors(
    warehouse: Warehouse, lateness: int | None = DAY_SECONDS
) -> StreamingQuery:
    """Start a query that appends the page log's unique visits (see :func:`get_unique_visits`).

    A live run evicts a day's device state ``lateness`` seconds after that day ends.

    ``dropDuplicates`` would keep an arbitrary row within a batch and shuffle all rows of a hot
    device. An aggregation avoids both, but emits an update in every batch that contains the key.
    An update is appended only if its key first appeared in a page log batch that no earlier
    micro-batch emitted updates from.
    """
    path = warehouse.state("unique_visitors", "progress")
    progress = SnapshotTable(warehouse.spark, path, "last_part bigint")

    def append_new_visits(updates: DataFrame, batch_id: int) -> None:
        prior_progress = progress.read(before=batch_id)
        last_part = (
            prior_progress.first().last_part
            if progress.exists(before=batch_id)
            else None
        )
        with cached(updates):
            new_visits = (
                updates
                if last_part is None
                else updates.filter(f"first_part > {last_part}")
            )
            unique_visitor_log(warehouse).append(
                new_visits.select("record.*"), batch_id
            )
            processed_parts = updates.select("last_part").union(prior_progress)
            progress.append(
                processed_parts.selectExpr("max(last_part) AS last_part"), batch_id
            )
        progress.free_superseded(batch_id)

    part_bounds = F.min(BATCH_COLUMN).alias("first_part"), F.max(BATCH_COLUMN).alias(
        "last_part"
    )
    updates = _get_first_session_starts(
        page_log(warehouse).stream(), warehouse.limit(lateness), *part_bounds
    )
    return warehouse.each_batch("unique_visitors", updates, append_new_visits, "update")


def unique_visitor_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per device and day: the first session start to arrive."""
    warehouse = replay(spark, data_dir, start_page_log, start_unique_visitors)
    visits = unique_visitor_log(warehouse).read()
    return visits.select(
        "common.mid", day_of_millis("ts").alias("dt"), "msg_id", *VISIT_COLUMNS
    )
