"""Backfill the traffic summary from the raw log to include late messages a live run dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.operators.joins import union_by_name
from shoptide.plans.traffic.bounces import get_session_starts
from shoptide.plans.traffic.new_visitors import materialize_repaired_views
from shoptide.plans.traffic.unique_visitors import get_unique_visits
from shoptide.plans.traffic.windows import (
    TRAFFIC_DIMENSIONS,
    TRAFFIC_MEASURES,
    build_traffic_facts,
    traffic_table,
    aggregate_traffic,
)
from shoptide.storage import materialize
from shoptide.streaming.tables import SummaryTable
from shoptide.streaming.warehouse import Warehouse

_REQUIRED_FIELDS = (
    "common.vc",
    "common.ch",
    "common.ar",
    "page.last_page_id",
    "page.during_time",
)


def traffic_summary(messages: DataFrame) -> DataFrame:
    """Compute in one batch the summary that the streaming traffic jobs produce for ``messages``."""
    page_views = materialize_repaired_views(messages, *_REQUIRED_FIELDS)
    bounces = get_session_starts(page_views).filter("bounced")
    return aggregate_traffic(
        build_traffic_facts(page_views, get_unique_visits(page_views), bounces)
    )


def backfill_traffic_summary(table: SummaryTable, messages: DataFrame) -> DataFrame:
    """Reconcile a stored traffic summary with the full log and return the corrections.

    Only changed rows get a new version, in one atomic write. An interrupted run therefore changes
    nothing, and the backfill is idempotent.
    """

    def pack_measures(df: DataFrame, name: str) -> DataFrame:
        return df.select(*table.keys, F.struct(*TRAFFIC_MEASURES).alias(name))

    comparison = (
        union_by_name(
            pack_measures(table.read(), "old"),
            pack_measures(traffic_summary(messages), "new"),
        )
        .groupBy(*table.keys)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    corrections = materialize(comparison.filter("NOT old <=> new"), "corrections")
    if not corrections.isEmpty():
        table.correct(corrections.select(*table.keys, "new.*"))

    action = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    deltas = [
        f"zeroifnull(new.{name}) - zeroifnull(old.{name}) AS {name.partition('_')[0]}_delta"
        for name in TRAFFIC_MEASURES
    ]
    return corrections.selectExpr(
        "stt", *TRAFFIC_DIMENSIONS, f"{action} AS action", *deltas
    )


def backfill_traffic(warehouse: Warehouse) -> DataFrame:
    """Backfill the warehouse's traffic summary from the full log."""
    return backfill_traffic_summary(
        traffic_table(warehouse), warehouse.topic_so_far("topic_log")
    )
