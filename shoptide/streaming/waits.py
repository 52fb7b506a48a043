"""Timeouts for live runs that wait for a second page view, a payment or the end of a hold.

The clock advances with event time. In a long-running job it also advances with wall-clock time
while the topic is idle, so that pending timeouts expire without another message.
"""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.operators.scopes import Transform, max_event_time, range_filter
from shoptide.streaming.tables import SnapshotTable
from shoptide.streaming.warehouse import Warehouse

# The maximum event time seen, the wall-clock time at which the last message arrived, and the time
# up to which timeouts have expired.
_CLOCK_STATE_SCHEMA = "latest bigint, heard_at_ms bigint, now bigint"


@dataclass(frozen=True)
class TimeoutSpec:
    """A timeout of ``length`` units of ``tick_ms`` milliseconds from a row's ``time`` column."""

    time: str
    length: int
    tick_ms: int = 1

    def timer(self, warehouse: Warehouse, job: str) -> "Timer":
        state_table = SnapshotTable(
            warehouse.spark, warehouse.state(job, "timer"), _CLOCK_STATE_SCHEMA
        )
        return Timer(self, state_table, keeps_running=bool(warehouse.trigger_interval))


@dataclass(frozen=True)
class Timer:
    """A timeout clock whose state is stored per batch, so a retried batch sees the same time."""

    wait: TimeoutSpec
    readings: SnapshotTable
    keeps_running: bool

    def with_ticks(self, rows: DataFrame) -> DataFrame:
        """Add a heartbeat source that triggers micro-batches in an idle job without adding rows.

        It is included in every run, since a checkpoint requires the sources it was created with.
        """
        heartbeats = rows.sparkSession.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        return rows.unionByName(
            heartbeats.filter("value < 0").select(), allowMissingColumns=True
        )

    def advance(self, batch_df: DataFrame, batch_id: int) -> tuple[int, Transform]:
        """Advance the clock and return the new time and a filter for rows that just timed out."""
        wall_ms = time.time_ns() // 1_000_000
        max_time, last_arrival_ms, previous_now = self.readings.read(
            batch_id
        ).first() or (0, wall_ms, 0)
        if batch_max_time := max_event_time(batch_df, self.wait.time):
            max_time = max(max_time, batch_max_time)
            last_arrival_ms = wall_ms
        idle_time = (
            (wall_ms - last_arrival_ms) // self.wait.tick_ms
            if self.keeps_running
            else 0
        )
        clock_state = {
            "latest": max_time,
            "heard_at_ms": last_arrival_ms,
            "now": max(previous_now, max_time + min(idle_time, self.wait.length)),
        }
        columns = [
            F.lit(value).cast("long").alias(name) for name, value in clock_state.items()
        ]
        self.readings.append(
            batch_df.sparkSession.range(1, numPartitions=1).select(columns), batch_id
        )
        self.readings.free_superseded(batch_id)
        now = self.readings.batch(batch_id).first().now
        return now, range_filter(
            [(previous_now - self.wait.length + 1, now - self.wait.length)],
            self.wait.time,
        )
