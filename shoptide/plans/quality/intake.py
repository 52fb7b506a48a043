"""Raw topic ingestion: quarantine invalid messages and deduplicate change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.functions.clock import local_date_from_seconds
from shoptide.functions.values import safe_partition_value
from shoptide.sources.app_log import get_rejected_records
from shoptide.sources.changes import (
    is_bootstrap_marker,
    get_rejected_changes,
    get_valid_changes,
)
from shoptide.storage import cached
from shoptide.streaming.tables import AppendTable, FileLog
from shoptide.streaming.warehouse import Warehouse, replay

REJECTED_MESSAGE_SCHEMA = "msg_id bigint, payload string, topic string, reason string"
INGESTED_CHANGE_SCHEMA = (
    "msg_id bigint, source_table string, change_type string, row_id string, ts bigint, "
    "payload string, source string, dt date"
)


def get_rejected_messages(
    log_messages_df: DataFrame, db_messages_df: DataFrame
) -> DataFrame:
    """Return invalid messages from both topics with their rejection reason and full payload."""
    rejected_log_df = get_rejected_records(log_messages_df).withColumn(
        "topic", F.lit("topic_log")
    )
    rejected_db_df = get_rejected_changes(db_messages_df).withColumn(
        "topic", F.lit("topic_db")
    )
    return rejected_log_df.unionByName(rejected_db_df).fillna({"payload": ""})


def quarantine_log(warehouse: Warehouse) -> FileLog:
    return warehouse.layer(
        FileLog, "quarantine", REJECTED_MESSAGE_SCHEMA, partition_by=["topic", "reason"]
    )


def start_quarantine(warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that quarantines rejected messages, partitioned by topic and reason."""
    rejected_df = get_rejected_messages(
        warehouse.topic("topic_log"), warehouse.topic("topic_db")
    )
    return warehouse.append("quarantine", rejected_df, quarantine_log(warehouse))


def dirty_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages quarantined for repair and replay, with their rejection reasons."""
    rejected_df = quarantine_log(replay(spark, data_dir, start_quarantine)).read()
    return rejected_df.select("topic", "msg_id", "reason", "payload")


def deduplicate_changes(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages by payload, keeping the lowest ``msg_id``, then parse the changes."""
    deduplicated_df = messages_df.groupBy("payload").agg(
        F.min("msg_id").alias("msg_id")
    )
    return (
        get_valid_changes(deduplicated_df)
        .filter(~is_bootstrap_marker())
        .select(
            "msg_id",
            F.col("table").alias("source_table"),
            F.col("type").alias("change_type"),
            F.col("data.id").alias("row_id"),
            "ts",
            local_date_from_seconds("ts").alias("dt"),
            "payload",
            safe_partition_value("table").alias("source"),
        )
    )


def landing_table(warehouse: Warehouse) -> AppendTable:
    return warehouse.layer(
        AppendTable, "ods_change", INGESTED_CHANGE_SCHEMA, partition_by=["source", "dt"]
    )


def start_change_landing(warehouse: Warehouse) -> StreamingQuery:
    """Start ingesting deduplicated ``topic_db`` changes, partitioned by source table and day.

    Payloads already written act as the deduplication state. A duplicate has the same date as its
    original however late it arrives, so each batch only scans the partitions for its own dates.
    """
    table = landing_table(warehouse)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.exists(before=batch_id):
            table.append(deduplicate_changes(batch_df), batch_id)
            return
        with cached(deduplicate_changes(batch_df)) as changes_df:
            batch_dates = changes_df.agg(F.collect_set("dt")).first()[0]
            existing_df = table.read(before=batch_id).filter(
                F.col("dt").isin(batch_dates)
            )
            table.append(changes_df.join(existing_df, "payload", "left_anti"), batch_id)
        table.compact(batch_id)

    return warehouse.each_batch(
        "change_landing", warehouse.topic("topic_db"), write_batch
    )


def change_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed with redelivered messages removed."""
    ingested_df = landing_table(replay(spark, data_dir, start_change_landing)).read()
    return ingested_df.drop("payload", "source")
