"""Merge a topic's partitions into the global arrival order that all jobs rely on.

A message's broker time is the running maximum of arrival time within its partition, which preserves
per-partition order. Messages are sorted by broker time, partition and offset. Each is buffered
until every partition has advanced past its broker time, after which no earlier message can arrive.
The order is therefore independent of batch size and partition lag.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.operators.joins import LONG_MAX, LONG_MIN, union_by_name
from shoptide.operators.ordered import max_before, with_running_aggregates, sum_before
from shoptide.sources.kafka import PARTITIONED_MESSAGE_SCHEMA
from shoptide.storage import materialize
from shoptide.streaming.tables import AppendTable, SnapshotTable
from shoptide.streaming.warehouse import Warehouse

_ORDER_COLUMNS = ("broker_time", "partition_no", "partition_offset")


def merged_topic_table(warehouse: Warehouse, topic: str = "topic_db") -> AppendTable:
    """Return the merged topic table, with ids from 1. Other jobs use the output folder as input."""
    return warehouse.layer(
        AppendTable, f"{topic}.parquet", f"msg_id bigint, {PARTITIONED_MESSAGE_SCHEMA}"
    )


@dataclass(frozen=True)
class _Intake:
    """Tables for a partition merge: the output, buffered messages and per-partition progress."""

    landed: AppendTable
    held: SnapshotTable
    progress: SnapshotTable

    @classmethod
    def of(cls, warehouse: Warehouse, topic: str) -> "_Intake":
        def get_state_table(name: str, schema: str) -> SnapshotTable:
            return SnapshotTable(
                warehouse.spark, warehouse.state(f"{topic}_intake", name), schema
            )

        return cls(
            merged_topic_table(warehouse, topic),
            get_state_table(
                "held", f"{PARTITIONED_MESSAGE_SCHEMA}, broker_time bigint"
            ),
            get_state_table(
                "progress", "partition_no int, broker_time bigint, landed_ct bigint"
            ),
        )

    def _timed(self, messages_df: DataFrame, progress_df: DataFrame) -> DataFrame:
        arrival_micros = F.unix_micros("arrived_at")
        return (
            with_running_aggregates(
                messages_df,
                ["partition_no"],
                ["partition_offset"],
                earlier=max_before(arrival_micros),
            )
            .join(F.broadcast(progress_df), "partition_no", "left")
            .withColumn(
                "broker_time", F.greatest(arrival_micros, "earlier", "broker_time")
            )
            .drop("earlier", "landed_ct")
        )

    def take(self, messages_df: DataFrame | None, partitions: int, step: int) -> None:
        """Write messages below the watermark and buffer the rest. Pass ``None`` to flush all."""
        progress_df = self.progress.read(before=step)
        pending_df = self.held.read(before=step)
        watermark = LONG_MAX
        if messages_df is not None:
            incoming_df = self._timed(materialize(messages_df, "messages"), progress_df)
            pending_df = materialize(pending_df.unionByName(incoming_df), "pending")
            partition_times_df = (
                union_by_name(progress_df, pending_df)
                .groupBy("partition_no")
                .max("broker_time")
            )
            partitions_seen, min_broker_time = partition_times_df.agg(
                F.count("*"), F.min("max(broker_time)")
            ).first()
            watermark = min_broker_time if partitions_seen >= partitions else LONG_MIN

        is_ready = F.col("broker_time") < watermark
        first_id = 1 + (progress_df.agg(F.sum("landed_ct")).first()[0] or 0)
        numbered_df = with_running_aggregates(
            pending_df.filter(is_ready), [], _ORDER_COLUMNS, ahead=sum_before(F.lit(1))
        )
        self.landed.append(
            numbered_df.withColumn("msg_id", first_id + F.zeroifnull("ahead")), step
        )
        self.held.append(pending_df.filter(~is_ready), step)
        combined_progress_df = union_by_name(
            progress_df, pending_df.withColumn("landed_ct", is_ready.cast("long"))
        )
        progress_aggs = F.max("broker_time").alias("broker_time"), F.sum(
            "landed_ct"
        ).alias("landed_ct")
        self.progress.append(
            combined_progress_df.groupBy("partition_no").agg(*progress_aggs), step
        )
        for table in (self.held, self.progress):
            table.free_superseded(step)


def start_partition_intake(
    warehouse: Warehouse, partitions: int, topic: str = "topic_db"
) -> StreamingQuery:
    """Start merging a topic's ``partitions`` by broker time, using the warehouse's batch size.

    The source is Kafka, or files with partition and offset columns instead of a message id.
    """
    intake = _Intake.of(warehouse, topic)

    # Micro-batches use even steps; odd steps are reserved for ``flush_partition_intake``.
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        intake.take(batch_df, partitions, step=2 * batch_id)

    return warehouse.each_batch(
        f"{topic}_intake", warehouse.partitioned_topic(topic), process_batch
    )


def flush_partition_intake(warehouse: Warehouse, topic: str = "topic_db") -> None:
    """Flush buffered messages that are blocked by an idle partition.

    Call this only after the job has caught up and stopped, with no partition known to be lagging.
    The job can resume afterwards; new messages are then ordered after the flushed ones.
    """
    intake = _Intake.of(warehouse, topic)
    step = intake.progress.next_batch_id()
    if step % 2:
        intake.take(None, 0, step)
