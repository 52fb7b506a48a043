"""Daily distinct counts: each key is counted once per day, in the window of its first event."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions.clock import day_of_millis, window_bounds, window_start
from shoptide.functions.values import sum_or_zero


def aggregate_per_window(rows: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate ``measures`` per summary window of ``ts``."""
    return (
        rows.groupBy(window_start("ts").alias("start"))
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .select(*window_bounds("start"), *measures)
    )


@dataclass(frozen=True)
class DailyCount:
    """The keys and measures that define a daily distinct count.

    Attributes:
        keys: The string columns that identify the entity being counted.
        measures: Returns, per measure, the condition a key's first event of the day must meet.
            It may use the keys, the event time ``ts`` and, with ``looks_back``, ``previous_dt``.
        looks_back: Whether a day's counts depend on the key's previous active day, as with
            first-time buyers and returning users. If not, a live run evicts state for past days.
    """

    keys: Sequence[str]
    measures: Callable[[], dict[str, Column]]
    looks_back: bool = False

    def totals(self, first_events: DataFrame, weight: Column) -> DataFrame:
        """Sum ``weight`` per window over the daily first events that qualify for each measure."""
        weights = {
            name: F.when(condition, weight)
            for name, condition in self.measures().items()
        }
        return aggregate_per_window(
            first_events,
            **{name: sum_or_zero(value) for name, value in weights.items()}
        )

    def count(self, events: DataFrame) -> DataFrame:
        """Compute the counts for a table of events. Even a hot key sorts only one row per day."""
        day = day_of_millis("ts").alias("dt")
        first_events = events.groupBy(*self.keys, day).agg(F.min("ts").alias("ts"))
        previous_dt = F.lag("dt").over(Window.partitionBy(*self.keys).orderBy("dt"))
        return self.totals(
            first_events.withColumn("previous_dt", previous_dt), F.lit(1)
        )
