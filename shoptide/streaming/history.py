"""Jobs that store their input in a history table and recompute the rows each micro-batch affects.

Spark's keyed state processes each key in a single task and cannot retract emitted rows. Jobs with
heavily skewed keys and results that late messages can invalidate instead keep a narrow Parquet
history next to their checkpoint. They apply the regular batch transformation to the affected part
of it, so batch and streaming share one definition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cache, cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoptide.operators.scopes import (
    Range,
    Transform,
    covering_ranges,
    everything,
    matching,
    range_filter,
    key_filter,
)
from shoptide.storage import materialize
from shoptide.streaming.tables import AppendTable
from shoptide.streaming.waits import TimeoutSpec
from shoptide.streaming.warehouse import Warehouse


@dataclass
class MicroBatch:
    """A micro-batch that has already been written to the job's history.

    In a job with a timeout, ``now`` is the time up to which timeouts have expired.
    """

    history: AppendTable
    batch_id: int
    now: int | None = None
    _ranges: dict[str, list[Range]] = field(default_factory=dict)

    @cached_property
    def is_first(self) -> bool:
        return not self.history.exists(before=self.batch_id)

    @cached_property
    def fresh(self) -> DataFrame:
        return self.history.batch(self.batch_id)

    @cached_property
    def earlier(self) -> DataFrame:
        return self.history.read(before=self.batch_id)

    @cached_property
    def due(self) -> DataFrame:
        """The rows due for processing: this batch's rows plus any requeued by :meth:`wake`."""
        return self.fresh

    def wake(self, row_filter: Transform) -> None:
        """Requeue earlier rows that match ``row_filter``, e.g. because their timeout expired."""
        if not self.is_first:
            self.due = self.due.unionByName(self.known(row_filter))

    def touching(self, *keys: str) -> Transform:
        """Return a filter for rows sharing ``keys`` with a due row; skips data by the first key."""
        return everything if self.is_first else key_filter(self.due, keys)

    def matching(self, *keys: str, stored_keys: Sequence[str] = ()) -> Transform:
        """Like :meth:`touching` without data skipping, for rows pruned by :meth:`around`."""
        return everything if self.is_first else matching(self.due, keys, stored_keys)

    def around(
        self, time: str, margin: int, target_col: str | None = None
    ) -> Transform:
        """Return a filter for rows within ``margin`` of a due row's ``time``; a few extra may pass.

        ``target_col`` is the time column of the filtered table, if its name differs from ``time``.
        """
        if self.is_first:
            return everything
        if time not in self._ranges:
            self._ranges[time] = covering_ranges(self.due, time)
        return range_filter(self._ranges[time], target_col or time, margin)

    def known(self, *filters: Transform) -> DataFrame:
        """Return earlier rows matching all ``filters``, materialized in batch scratch space."""
        rows = self.earlier
        for row_filter in filters:
            rows = row_filter(rows)
        return materialize(rows, "known")

    def recall(self, *filters: Transform) -> DataFrame:
        """Return the union of this batch's rows and the earlier rows matching all ``filters``."""
        return (
            self.fresh
            if self.is_first
            else self.fresh.unionByName(self.known(*filters))
        )


def start_with_history(
    warehouse: Warehouse,
    job: str,
    rows: DataFrame,
    handler: Callable[[MicroBatch], None],
    searched_by: Sequence[str],
    preprocess: Transform = everything,
    retain: Transform = everything,
    wait: TimeoutSpec | None = None,
) -> StreamingQuery:
    """Start a job that appends each micro-batch of ``rows`` to its history and calls ``handler``.

    After the first batch, ``handler`` only runs if there are rows to process. The history is sorted
    by ``searched_by``, the columns the job uses for data skipping. ``preprocess`` reduces a batch
    to what the job needs. ``retain`` does the same during compaction and may drop rows permanently.
    """
    timer = wait and wait.timer(warehouse, job)

    @cache
    def get_history_table(schema: StructType) -> AppendTable:
        path = warehouse.state(job, "history")
        return AppendTable(warehouse.spark, path, schema, searched_by=searched_by)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows = preprocess(batch_df)
        history = get_history_table(new_rows.schema)
        history.append(new_rows, batch_id)
        micro_batch = MicroBatch(history, batch_id)
        if timer:
            micro_batch.now, expired_filter = timer.advance(micro_batch.fresh, batch_id)
            micro_batch.wake(expired_filter)
        if micro_batch.is_first or not micro_batch.due.isEmpty():
            handler(micro_batch)
        # Spark drops late rows using the previous batch's watermark, so eviction lags a batch too.
        history.compact(batch_id - 1, retain)
        history.free_superseded(batch_id)

    return warehouse.each_batch(
        job, timer.with_ticks(rows) if timer else rows, process_batch
    )
