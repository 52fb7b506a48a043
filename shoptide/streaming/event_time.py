"""Event-time helpers: watermarks, tumbling windows and interval joins.

``lateness`` is the watermark delay in seconds. None disables the watermark, so no row is late and
no state expires. These helpers also work on batch DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.clock import DAY_SECONDS, WINDOW_SECONDS, window_bounds
from shoptide.operators.joins import TimeRangeCondition, range_join
from shoptide.operators.scopes import Transform, everything, recency_filter

# Default watermark delay for join jobs, where a dropped row is lost to every downstream reader.
JOIN_WAIT_SECONDS = DAY_SECONDS

# With three salts, a hot key holding a third of all rows sends only a ninth to any one task.
NUM_JOIN_SALTS = 3

EVENT_TIME = "event_time"
_WINDOW_DURATION = f"{WINDOW_SECONDS} seconds"


def with_event_time(
    rows: DataFrame,
    millis: Column | str,
    lateness: int | None,
    output_col: str = EVENT_TIME,
) -> DataFrame:
    timestamped = rows.withColumn(output_col, F.timestamp_millis(millis))
    return (
        timestamped
        if lateness is None
        else timestamped.withWatermark(output_col, f"{lateness} seconds")
    )


def tumble(rows: DataFrame, keys: Sequence[str] = (), **measures: Column) -> DataFrame:
    """Aggregate ``measures`` by ``keys`` over tumbling event-time windows."""
    return (
        rows.groupBy(F.window(EVENT_TIME, _WINDOW_DURATION), *keys)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .select(*window_bounds(F.unix_millis("window.start")), *keys, *measures)
    )


def drop_late(
    rows: DataFrame,
    millis: Column | str,
    lateness: int | None,
    identity: Sequence[str],
    by_window: bool = False,
) -> DataFrame:
    """Drop rows whose event time (or window, if ``by_window`` is set) is behind the watermark.

    Spark only enforces a watermark in a stateful operator. Deduplicating on the unique key
    ``identity`` adds one that has no other effect and keeps only recent rows in state.
    """
    if lateness is None:
        return rows
    watermarked = with_event_time(rows, millis, lateness)
    if by_window:
        watermarked = watermarked.select(
            *rows.columns, F.window(EVENT_TIME, _WINDOW_DURATION)
        )
    return watermarked.dropDuplicates([*identity, watermarked.columns[-1]]).select(
        rows.columns
    )


def retention_filter(
    time: str,
    lateness: int | None,
    lookback: int,
    tick_ms: int = 1,
    now: str | None = None,
) -> Transform:
    """Return a filter for history rows within ``lookback`` of any row that is not yet late.

    ``time`` and ``lookback`` are in units of ``tick_ms`` milliseconds. ``now`` is the column used
    to determine lateness, if it differs from ``time``.
    """
    return (
        everything
        if lateness is None
        else recency_filter(time, lateness * 1000 // tick_ms + lookback, now)
    )


def _salt_and_replicate(
    rows: DataFrame, salt_col: str, replica_col: str, salts: int
) -> DataFrame:
    """Assign each row a salt in ``salt_col`` and replicate it for every salt in ``replica_col``.

    Rows without message ids come directly from files, where a seeded ``rand`` is deterministic too.
    """
    id_cols = [name for name in rows.columns if name.endswith("msg_id")]
    salt = (
        F.pmod(F.xxhash64(*id_cols), F.lit(salts))
        if id_cols
        else F.floor(F.rand(0) * salts)
    )
    all_salts = F.explode(F.lit(list(range(salts))))
    return rows.withColumn(salt_col, salt.cast("int")).withColumn(
        replica_col, all_salts
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    within: TimeRangeCondition,
    lateness: int | None,
    tick_ms: int = 1000,
    salts: int = 1,
) -> DataFrame:
    """Inner-join two streams ``within`` a time range, in units of ``tick_ms`` milliseconds.

    With a watermark, Spark evicts a row from state once it can no longer be matched. The result
    then keeps the left side's event time, so that it can be joined again.

    Spark cannot split a skewed key in a stream-stream join, so each key is salted over a ``salts``
    by ``salts`` grid. Left rows are replicated across a grid row and right rows across a column, so
    each pair matches in exactly one cell. A task then gets 1/``salts`` of a key's rows, and state
    grows by a factor of ``salts``. The number of salts must not change for an existing job.
    """
    salt_cols = ("_left_salt", "_right_salt") if salts > 1 else ()
    if salt_cols:
        left = _salt_and_replicate(left, *salt_cols, salts)
        right = _salt_and_replicate(right, *reversed(salt_cols), salts)
    if lateness is None:
        return range_join(left, right, [*keys, *salt_cols], within).drop(*salt_cols)
    if EVENT_TIME not in left.columns:
        left = with_event_time(left, F.col(within.left) * tick_ms, lateness)
    right = with_event_time(
        right, F.col(within.right) * tick_ms, lateness, "_partner_time"
    )
    interval = F.expr(f"INTERVAL {within.limit * tick_ms} MILLISECONDS")
    in_range = F.col("_partner_time").between(
        F.col(EVENT_TIME) - interval, F.col(EVENT_TIME) + interval
    )
    return range_join(left, right, [*keys, *salt_cols], within, in_range).drop(
        "_partner_time", *salt_cols
    )
