"""Holds: fixed-length windows, each started by the first event after the previous one ends.

Unlike a session window, a hold is not extended by the events inside it, so its start depends on
all earlier holds. Keys with few events are scanned sequentially. For hot keys, the chain of hold
starts is resolved by pointer doubling, which takes a logarithmic number of joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.operators.ordered import (
    max_before,
    min_after,
    with_running_aggregates,
    sum_before,
)
from shoptide.operators.skew import salted_lookup
from shoptide.storage import materialize

MAX_WALKED_EVENTS = 100


def _assign_holds_sequentially(
    events: DataFrame, keys: Sequence[str], length: int
) -> DataFrame:
    def update_hold(hold: Column, event_time: Column) -> Column:
        new_hold = F.struct(
            (hold["hold_no"] + 1).alias("hold_no"), event_time.alias("opened_at")
        )
        return F.when(event_time < hold["opened_at"] + length, hold).otherwise(new_hold)

    running_times = F.collect_list("at").over(Window.partitionBy(*keys).orderBy("at"))
    initial_state = F.expr("struct(0L AS hold_no, bigint(NULL) AS opened_at)")
    assigned = events.withColumn(
        "_hold", F.aggregate(running_times, initial_state, update_hold)
    )
    return assigned.select(*events.columns, "_hold.*")


def _find_hold_starts(events: DataFrame, keys: Sequence[str], length: int) -> DataFrame:
    """Return the ``(keys, at)`` of each event that starts a hold."""
    # Emit two timeline points per event: the event itself and the end of the hold it would start.
    points = events.selectExpr(
        *keys, "at", f"stack(2, at, 1, at + {length}, 0) AS (position, is_event)"
    )
    event_time = F.when(F.col("is_event") == 1, F.col("at"))
    linked = with_running_aggregates(
        points,
        keys,
        ["position", "is_event"],
        previous=max_before(event_time),
        next=min_after(event_time),
    )
    linked = materialize(linked, "hold-links")

    # An event after a gap of at least one hold length always starts a hold. A successor two or more
    # lengths away follows such a gap, so pointers only need following through dense runs of events.
    starts = linked.filter(
        f"is_event = 1 AND (previous IS NULL OR at - previous >= {length})"
    )
    starts = starts.select(*keys, "at")
    pointers = linked.filter(f"is_event = 0 AND next - at < {2 * length}").select(
        *keys, "at", "next"
    )
    while not pointers.isEmpty():
        next_starts = starts.join(pointers, [*keys, "at"]).selectExpr(
            *keys, "next AS at"
        )
        starts = materialize(
            starts.unionByName(next_starts).distinct(), "hold-openings"
        )
        next_hops = pointers.selectExpr(*keys, "at AS next", "next AS further")
        doubled = pointers.join(next_hops, [*keys, "next"]).selectExpr(
            *keys, "at", "further AS next"
        )
        pointers = materialize(doubled, "hold-jumps")
    return starts


def _assign_holds_by_pointer_doubling(
    events: DataFrame, keys: Sequence[str], length: int
) -> DataFrame:
    starts = _find_hold_starts(events, keys, length).withColumn("is_event", F.lit(0))
    points = events.withColumn("is_event", F.lit(1)).unionByName(
        starts, allowMissingColumns=True
    )
    is_start = F.col("is_event") == 0
    numbered = with_running_aggregates(
        points,
        keys,
        ["at", "is_event"],
        hold_no=sum_before(is_start.cast("int")),
        opened_at=max_before(F.when(is_start, F.col("at"))),
    )
    return numbered.filter(~is_start).drop("is_event")


def with_holds(events: DataFrame, keys: Sequence[str], length: int) -> DataFrame:
    """Add ``hold_no`` (1-based per key) and ``opened_at`` to rows unique on ``(keys, at)``.

    Keys must not be null.
    """
    events = materialize(events, "hold-events")
    hot_keys = events.groupBy(*keys).agg(F.count("*").alias("_size"))
    hot_keys = hot_keys.filter(F.col("_size") > MAX_WALKED_EVENTS)
    if hot_keys.isEmpty():
        return _assign_holds_sequentially(events, keys, length)
    tagged = materialize(salted_lookup(events, hot_keys, keys), "hold-events")
    regular_holds = _assign_holds_sequentially(
        tagged.filter("_size IS NULL"), keys, length
    )
    hot_holds = _assign_holds_by_pointer_doubling(
        tagged.filter("_size IS NOT NULL"), keys, length
    )
    return regular_holds.unionByName(hot_holds).drop("_size")
