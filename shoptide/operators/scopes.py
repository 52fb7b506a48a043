"""Scopes: transforms that prune a large stored table to the part relevant to a set of new rows.

They filter on a few literal ranges that tightly bound the new rows, so Parquet can skip the files
and pages outside them. An outlier gets its own range instead of widening the others.
"""

from collections.abc import Callable, Sequence
from heapq import nlargest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.operators.skew import salted_lookup

Transform = Callable[[DataFrame], DataFrame]
# Inclusive (min, max) bounds of a set of strings or integers.
Range = tuple[str, str] | tuple[int, int]

MAX_RANGES = 64

_MAX_BUCKETS = 900
_COARSENESS_LEVELS = 12


def everything(rows: DataFrame) -> DataFrame:
    return rows


def max_event_time(rows: DataFrame, time: str) -> int:
    """Return the maximum of the event-time column ``time``, or 0 if it has no values."""
    return rows.agg(F.max(time)).first()[0] or 0


def _bucket_ranges(values: DataFrame, is_string: bool) -> list[Range]:
    """Return per-bucket ranges at the finest granularity with at most about ``_MAX_BUCKETS``.

    Only the bucket width is based on an estimate. Every value is covered by one of the ranges.
    """
    sample = values.take(_MAX_BUCKETS + 1)
    if len(sample) <= _MAX_BUCKETS:
        return [(row.value, row.value) for row in sample]
    bucket_sql = (
        "left(value, length(value) - {})" if is_string else "shiftright(value, 3 * {})"
    )
    levels = [F.expr(bucket_sql.format(level)) for level in range(_COARSENESS_LEVELS)]
    counts = values.agg(
        *[F.approx_count_distinct(level, 0.1) for level in levels]
    ).first()
    eligible_levels = [
        level for level, count in zip(levels, counts) if count <= _MAX_BUCKETS
    ]
    bounds = values.groupBy(*eligible_levels[:1]).agg(F.min("value"), F.max("value"))
    return [row[-2:] for row in bounds.collect()]


def _distance(low: str | int, high: str | int) -> float:
    """Return ``high - low``, treating strings as base-256 numbers padded or truncated to 32 bytes."""
    if isinstance(low, int):
        return high - low
    low, high = (
        int.from_bytes(text.encode()[:32].ljust(32, b"\0"), "big")
        for text in (low, high)
    )
    return high - low


def covering_ranges(rows: DataFrame, column: str) -> list[Range]:
    """Return at most ``MAX_RANGES`` ranges covering a column's values, split at the widest gaps."""
    values = rows.select(F.col(column).alias("value")).dropna()
    buckets = sorted(set(_bucket_ranges(values, values.dtypes[0][1] == "string")))
    gaps = {
        i: _distance(buckets[i - 1][1], buckets[i][0]) for i in range(1, len(buckets))
    }
    splits = [0, *sorted(nlargest(MAX_RANGES - 1, gaps, key=gaps.get)), len(buckets)]
    return [
        (buckets[a][0], buckets[b - 1][1]) for a, b in zip(splits, splits[1:]) if a < b
    ]


def _in_ranges(column: str, ranges: Sequence[Range]) -> Column:
    """Build the range predicate as SQL, since Column operators would call the JVM for each bound."""

    def to_literal(value: str | int) -> str:
        return (
            f"string(X'{value.encode().hex()}')"
            if isinstance(value, str)
            else f"{value}L"
        )

    predicates = [
        f"{column} >= {to_literal(low)} AND {column} <= {to_literal(high)}"
        for low, high in ranges
    ]
    return F.expr(" OR ".join(predicates) or "false")


def matching(
    rows: DataFrame, keys: Sequence[str], stored_keys: Sequence[str] = ()
) -> Transform:
    """Return a scope that applies a null-safe semi-join against the ``keys`` of ``rows``.

    The stored side uses ``stored_keys`` if given. This does no data skipping by itself, so apply it
    after a scope that does.
    """

    def build_join_key(names: Sequence[str]) -> Column:
        # Struct equality treats null fields as equal.
        return F.struct(
            *[F.col(name).alias(f"_{i}") for i, name in enumerate(names)]
        ).alias("_key")

    distinct_keys = rows.select(*keys).distinct().select(build_join_key(keys))

    def apply_scope(stored: DataFrame) -> DataFrame:
        candidates = stored.select("*", build_join_key(stored_keys or keys))
        return salted_lookup(candidates, distinct_keys, ["_key"], "left_semi").drop(
            "_key"
        )

    return apply_scope


def key_filter(rows: DataFrame, keys: Sequence[str]) -> Transform:
    """Like :func:`matching`, with data skipping on the first key. Reads ``rows`` more than once."""
    is_in_range = F.col(keys[0]).isNull() | _in_ranges(
        keys[0], covering_ranges(rows, keys[0])
    )
    scope = matching(rows, keys)
    return lambda stored: scope(stored.filter(is_in_range))


def range_filter(ranges: Sequence[Range], column: str, margin: int = 0) -> Transform:
    """Return a scope that keeps rows whose ``column`` is in ``ranges``, widened by ``margin``."""
    widened: list[Range] = []
    for low, high in sorted(ranges):
        if widened and low - margin <= widened[-1][1]:
            widened[-1] = widened[-1][0], max(widened[-1][1], high + margin)
        else:
            widened.append((low - margin, high + margin))
    return lambda stored: stored.filter(_in_ranges(column, widened))


def recency_filter(
    time: str, duration: int, reference_column: str | None = None
) -> Transform:
    """Return a scope that keeps rows whose ``time`` is at most ``duration`` behind the latest time.

    The latest time is the maximum of ``reference_column``, which defaults to ``time``.
    """
    return lambda stored: stored.filter(
        F.col(time) >= max_event_time(stored, reference_column or time) - duration
    )
