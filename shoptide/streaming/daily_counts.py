"""Streaming summaries that count each user once per day, in the window of their first event.

Event times per user are held in Spark's keyed state. Events are pre-aggregated within each task
before the shuffle to avoid hot keys. Users are hashed into groups that share a state entry, which
amortizes the cost of each Python call across the group.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from shoptide.functions.clock import (
    DAY_MS,
    OFFSET_MS,
    WINDOW_MS,
    day_of_millis,
    window_start,
)
from shoptide.operators.daily import DailyCount
from shoptide.sources.tables import string_columns_ddl
from shoptide.streaming.event_time import with_event_time
from shoptide.streaming.tables import (
    EARLIEST_MS_COLUMN,
    SIGN_COLUMN,
    SummaryTable,
    sign_of,
)
from shoptide.streaming.warehouse import Warehouse

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUPS_PER_PARTITION = 32

# The event time passes through pandas, whose timestamps overflow in the year 2262.
_CLAMP_TO_PANDAS_RANGE_SQL = "least(greatest(judged_ms, 0), 9000000000000)"
_EVENT_SCHEMA = "person string, ts bigint, weight bigint, judged_ms bigint"
_STATE_SCHEMA = "people array<string>, times array<bigint>, weights array<bigint>"
_CHANGE_SCHEMA = "person string, ts bigint, previous_ts bigint, weight bigint"


def _preaggregate_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each Arrow batch to one row per user and window."""
    aggregations = {"ts": "min", "weight": "sum", "judged_ms": "max"}
    for batch in batches:
        groups = pa.table(batch).group_by(
            ["person", "window", "judged_window"], use_threads=False
        )
        rows = groups.aggregate(list(aggregations.items()))
        rows = rows.select(["person", *map("_".join, aggregations.items())])
        yield from rows.rename_columns(["person", *aggregations]).to_batches()


def _epoch_day(millis: int) -> int:
    return (millis + OFFSET_MS) // DAY_MS


def _get_daily_first_times(event_counts: Counter) -> list[int]:
    """Return the timestamp of each day's first non-retracted event, in ascending order."""
    return sorted(
        {_epoch_day(ts): ts for ts in sorted(+event_counts, reverse=True)}.values()
    )


def _pair_with_previous(first_times: list[int]) -> set[tuple[int, int | None]]:
    return set(zip(first_times, [None, *first_times]))


def _update_group_state(
    _group: tuple,
    frames: Iterable[pd.DataFrame],
    state: GroupState,
    is_live: bool,
    looks_back: bool,
    can_be_withdrawn: bool,
) -> Iterator[pd.DataFrame]:
    """Apply a group's events to its state and emit added or retracted daily first events."""
    watermark = state.getCurrentWatermarkMs() if is_live else 0
    cutoff_ms = watermark // WINDOW_MS * WINDOW_MS if watermark else -(2**63)
    counts_by_user: dict[str, Counter] = defaultdict(Counter)
    for user, ts, weight in zip(*state.get) if state.exists else ():
        counts_by_user[user][ts] = weight

    old_pairs_by_user = {}
    for frame in frames:
        for user, ts, weight, event_time_ms, *_ in frame.to_numpy(object):
            if event_time_ms >= cutoff_ms:
                if user not in old_pairs_by_user:
                    old_pairs_by_user[user] = _pair_with_previous(
                        _get_daily_first_times(counts_by_user[user])
                    )
                counts_by_user[user][ts] += weight

    changes, state_rows = [], []
    for user, event_counts in counts_by_user.items():
        first_times = _get_daily_first_times(event_counts)
        if user in old_pairs_by_user:
            new_pairs = _pair_with_previous(first_times)
            changes += [
                (user, *pair, 1) for pair in new_pairs - old_pairs_by_user[user]
            ]
            changes += [
                (user, *pair, -1) for pair in old_pairs_by_user[user] - new_pairs
            ]
        retained_times = {
            ts
            for ts in first_times
            if looks_back or _epoch_day(ts) >= _epoch_day(cutoff_ms)
        }
        if can_be_withdrawn:
            # While an event can still be retracted, a later one may become the day's first.
            retained_times.update(ts for ts in +event_counts if ts >= cutoff_ms)
        state_rows += [(user, ts, event_counts[ts]) for ts in retained_times]

    state.update(tuple(map(list, zip(*state_rows))) or ([], [], []))
    if changes:
        yield pd.DataFrame(
            changes, columns=["person", "ts", "previous_ts", "weight"], dtype=object
        )


def start_daily_counts(
    warehouse: Warehouse,
    job: str,
    events: DataFrame,
    rule: DailyCount,
    table: SummaryTable,
    lateness: int | None,
) -> StreamingQuery:
    """Start a query that incrementally maintains the counts defined by ``rule`` in ``table``.

    Each event has the rule's keys and a timestamp ``ts`` in milliseconds. Changelog events also
    have a sign and their row's earliest time, and are truncated to the window start. A late or
    retracted event can move a user to another window, so each batch adds its deltas to the table.
    """
    lateness = warehouse.limit(lateness)
    can_be_withdrawn = SIGN_COLUMN in events.columns
    num_partitions = int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))
    num_groups = warehouse.fixed(job, "groups", num_partitions * GROUPS_PER_PARTITION)

    watermark_col = F.col(EARLIEST_MS_COLUMN if can_be_withdrawn else "ts")
    preaggregated = events.select(
        F.to_json(F.struct(*rule.keys)).alias("person"),
        (window_start("ts") if can_be_withdrawn else F.col("ts")).alias("ts"),
        sign_of(events).cast("long").alias("weight"),
        watermark_col.alias("judged_ms"),
        window_start("ts").alias("window"),
        window_start(watermark_col).alias("judged_window"),
    ).mapInArrow(_preaggregate_events, _EVENT_SCHEMA)
    update_state = partial(
        _update_group_state,
        is_live=lateness is not None,
        looks_back=rule.looks_back,
        can_be_withdrawn=can_be_withdrawn,
    )
    changes = (
        with_event_time(preaggregated, F.expr(_CLAMP_TO_PANDAS_RANGE_SQL), lateness)
        .withColumn("group", F.pmod(F.xxhash64("person"), F.lit(num_groups)))
        .groupBy("group")
        .applyInPandasWithState(
            update_state, _CHANGE_SCHEMA, _STATE_SCHEMA, "append", "NoTimeout"
        )
        .withColumn("who", F.from_json("person", string_columns_ddl(*rule.keys)))
        .select(
            "who.*", "ts", day_of_millis("previous_ts").alias("previous_dt"), "weight"
        )
    )

    def apply_deltas(batch_df: DataFrame, batch_id: int) -> None:
        table.add(rule.totals(batch_df, F.col("weight")), batch_id)

    return warehouse.each_batch(job, changes, apply_deltas)
