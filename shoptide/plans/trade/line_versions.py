"""Changelog of order lines joined to their activities, and a buffer that reduces update churn.

Consumers that support retractions read the changelog. Other consumers read the buffered lines,
where versions that arrive within seconds of each other are deduplicated to the latest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.functions.clock import millis_of_utc_text, format_utc_time
from shoptide.operators.holds import with_holds
from shoptide.operators.joins import union_by_name
from shoptide.operators.skew import HotKeys, JoinSpec, find_hot_keys, salted_join
from shoptide.sources.changes import field, filter_inserts
from shoptide.streaming.event_time import retention_filter
from shoptide.streaming.history import MicroBatch, start_with_history
from shoptide.streaming.tables import AppendTable, ChangelogTable
from shoptide.streaming.waits import TimeoutSpec
from shoptide.streaming.warehouse import Warehouse, replay

BUFFER_MS = 5000

CHANGELOG_SCHEMA = (
    "od_msg_id bigint, act_msg_id bigint, op string, at_msg_id bigint, id string, "
    "activity_id string, row_op_ts string"
)
BUFFERED_LINE_SCHEMA = (
    "id string, hold_no int, version_ct bigint, od_msg_id bigint, act_msg_id bigint, "
    "activity_id string, row_op_ts string"
)


def extract_lines_and_activities(changes: DataFrame) -> DataFrame:
    """Return order line and activity inserts, keyed by line ``id``, with their arrival time."""
    is_line = F.col("table") == "order_detail"
    return (
        filter_inserts(changes, "order_detail", "order_detail_activity")
        .select(
            F.when(is_line, field("id"))
            .otherwise(field("order_detail_id"))
            .alias("id"),
            is_line.alias("is_line"),
            "msg_id",
            format_utc_time("arrived_at").alias("stamp"),
            "data.activity_id",
        )
        .filter("id IS NOT NULL")
    )


def join_changelog(events: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Return the line-to-activity left join changelog for new ``events``, given their ``history``.

    A line that arrives before all its activities is emitted unmatched (``+``) and retracted
    (``-``) when the first one arrives. Each match is emitted with the later of its two messages.
    """
    events = events.withColumn("is_fresh", F.lit(True))
    if history is not None:
        events = events.unionByName(history.withColumn("is_fresh", F.lit(False)))
    arrival_expr = "struct(is_fresh, msg_id, stamp)"
    lines = events.filter("is_line").selectExpr("id", f"{arrival_expr} AS line")
    activities = events.filter("NOT is_line").selectExpr(
        "id", f"{arrival_expr} AS act", "activity_id"
    )
    first_activities = activities.groupBy("id").agg(F.min("act").alias("first"))

    join_spec = JoinSpec(lines, activities, ["id"])
    (hot_keys,) = find_hot_keys(join_spec)
    matches = salted_join(join_spec, "inner", hot_keys)
    unmatched_entries = (
        salted_join(
            JoinSpec(lines, first_activities, ["id"]), "left", HotKeys(hot_keys.left)
        )
        .filter("first IS NULL OR first > line")
        .selectExpr("id", "line", "stack(2, '+', line, '-', first) AS (op, cause)")
    )
    entries = union_by_name(
        matches.selectExpr("*", "'+' AS op", "greatest(line, act) AS cause"),
        unmatched_entries,
    )
    return entries.filter("cause.is_fresh").selectExpr(
        "line.msg_id AS od_msg_id",
        "act.msg_id AS act_msg_id",
        "op",
        "cause.msg_id AS at_msg_id",
        "id",
        "activity_id",
        "cause.stamp AS row_op_ts",
    )


def changelog_table(warehouse: Warehouse) -> AppendTable:
    name = "dwd_trade_order_activity_changelog"
    return warehouse.layer(
        AppendTable, name, CHANGELOG_SCHEMA, file_format="json", keys=["id"]
    )


def start_join_changelog(warehouse: Warehouse) -> StreamingQuery:
    """Append the join changelog entries for each ``topic_db`` micro-batch."""
    table = changelog_table(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        history = None if batch.is_first else batch.known(batch.touching("id"))
        table.append(join_changelog(batch.fresh, history), batch.batch_id)

    events = extract_lines_and_activities(warehouse.changes())
    return start_with_history(
        warehouse, "join_changelog", events, process_batch, ["id"]
    )


def order_join_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the left join of order lines and activities as inserts and retractions."""
    return changelog_table(replay(spark, data_dir, start_join_changelog)).read()


def extract_line_versions(changelog: DataFrame) -> DataFrame:
    """Return changelog inserts as ``version`` structs that sort by time, then triggering message."""
    op_time_ms = millis_of_utc_text("row_op_ts").alias("at")
    version = F.struct(
        op_time_ms, "at_msg_id", "od_msg_id", "act_msg_id", "activity_id", "row_op_ts"
    )
    return changelog.filter("op = '+'").select(
        "id",
        op_time_ms,
        F.lit(1).cast("long").alias("version_ct"),
        version.alias("version"),
    )


def _merge_versions(versions: DataFrame, *keys: str) -> DataFrame:
    return versions.groupBy(*keys).agg(
        F.sum("version_ct").alias("version_ct"), F.max("version").alias("version")
    )


def get_latest_buffered_lines(
    versions: DataFrame, hold_ms: int = BUFFER_MS, now_ms: int | None = None
) -> DataFrame:
    """Return the latest version per buffer window, skipping windows open at ``now_ms`` if given."""
    buffered = with_holds(_merge_versions(versions, "id", "at"), ["id"], hold_ms)
    if now_ms is not None:
        buffered = buffered.filter(F.col("opened_at") + hold_ms <= now_ms)
    return _merge_versions(buffered, "id", "hold_no").select(
        "id",
        F.col("hold_no").cast("int"),
        "version_ct",
        *[
            f"version.{name}"
            for name in ("od_msg_id", "act_msg_id", "activity_id", "row_op_ts")
        ],
    )


def held_table(warehouse: Warehouse) -> ChangelogTable:
    name = "dwd_trade_order_line_held"
    keys = ["id", "hold_no"]
    return warehouse.layer(
        ChangelogTable, name, BUFFERED_LINE_SCHEMA, file_format="json", keys=keys
    )


def start_version_hold(
    warehouse: Warehouse, hold_ms: int = BUFFER_MS, retention: int | None = None
) -> StreamingQuery:
    """Buffer line versions from the changelog and emit the latest one per buffer window.

    In live mode, time advances with any line's version and also while the topic is idle. If
    ``retention`` (seconds) is set, older versions are evicted from state; a line that changes after
    eviction restarts its buffer window numbering.
    """
    table = held_table(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        line_filter = batch.touching("id")
        table.replace(
            line_filter,
            get_latest_buffered_lines(batch.recall(line_filter), hold_ms, batch.now),
            batch.batch_id,
        )

    return start_with_history(
        warehouse,
        "version_hold",
        extract_line_versions(changelog_table(warehouse).stream()),
        process_batch,
        searched_by=["id"],
        retain=retention_filter("at", warehouse.limit(retention), hold_ms),
        wait=TimeoutSpec("at", hold_ms) if warehouse.live else None,
    )


def order_version_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's latest version per five-second buffer window."""
    return held_table(
        replay(spark, data_dir, start_join_changelog, start_version_hold)
    ).read()
