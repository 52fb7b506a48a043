"""Skew-tolerant running aggregates over the ordered rows of each key.

``Window.partitionBy(key)`` sends all rows of a key to one task. Here a hot key is split into
contiguous slices: the window runs within each slice, and the result is merged with the other
slices' partial aggregates from a table with one row per slice. Lag, lead, row number and as-of
joins can all be expressed as running aggregates.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptide.operators.skew import (
    SAMPLES_PER_SLICE,
    Bulk,
    has_key_hash,
    key_hash,
    partition_count,
    sample_hot_rows,
)

_SLICE_COLUMN = "_slice"
_GROUP_COLUMN = "_group"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over all preceding or following rows, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def frame(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> RunningAggregate:
    """Sum the preceding rows. As in SQL, the result is null if there are no values to sum."""
    return RunningAggregate(value, F.sum, lambda a, b: F.coalesce(a + b, a, b))


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum over the preceding rows.

    For a struct that starts with the order columns, this is the previous row.
    """
    return RunningAggregate(value, F.max, F.greatest)


def min_before(value: Column) -> RunningAggregate:
    """Take the minimum over the preceding rows.

    For a struct that starts with the order columns, this is the first row.
    """
    return RunningAggregate(value, F.min, F.least)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum over the following rows.

    For a struct that starts with the order columns, this is the next row.
    """
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def search_sorted(position: Column, boundaries: list[tuple[int, ...]]) -> Column:
    """Count the sorted ``boundaries`` at or before ``position`` using binary search.

    The search is a fold because the optimizer would inline a chain of columns to exponential size.
    """
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<array<bigint>>")
    strides = F.lit(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def advance(count: Column, stride: Column) -> Column:
        candidate = count + stride
        return F.when(
            F.get(boundary_array, candidate - 1) <= position, candidate
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: RunningAggregate
) -> DataFrame:
    """Add one column per entry in ``aggs``. Without ``keys``, aggregate over the whole table.

    ``order`` names non-null integer columns that identify a row within its key. ``rows`` is read
    more than once, so materialize or cache it. Larger tables get more tasks rather than larger ones.
    """
    table_size = Bulk.of(rows)
    hot_samples = sample_hot_rows(rows, keys, order, table_size)
    group_keys = [*keys, _SLICE_COLUMN] if hot_samples else keys
    local_aggs = {
        name: agg.aggregate(agg.value).over(agg.frame(group_keys, order))
        for name, agg in aggs.items()
    }
    # By default, Spark uses the session's partition count and coalesces well-compressed partitions.
    is_large = table_size.tasks > 1
    num_partitions = partition_count(rows, table_size.tasks)
    if not hot_samples:
        return (
            rows.repartition(num_partitions, *keys) if is_large and keys else rows
        ).withColumns(local_aggs)

    boundaries = hot_samples[::SAMPLES_PER_SLICE]
    is_hot = has_key_hash(keys, {boundary[0] for boundary in boundaries})
    range_slice = search_sorted(F.array(key_hash(keys), *order), boundaries)
    # Slices are assigned to tasks round-robin. A non-hot key is one slice, numbered by its hash.
    hash_slice = F.pmod(key_hash(keys), F.lit(num_partitions)).cast("int")
    sliced = rows.withColumn(
        _SLICE_COLUMN, F.when(is_hot, range_slice).otherwise(hash_slice)
    )
    slice_totals = (
        sliced.filter(is_hot)
        .groupBy(*group_keys)
        .agg(*[agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()])
    )
    cross_slice_aggs = [
        agg.aggregate(F.col(name)).over(agg.frame(keys, [_SLICE_COLUMN])).alias(name)
        for name, agg in aggs.items()
    ]
    # Safe to broadcast: at most two rows per boundary, whose count is independent of table size.
    slice_lookup = F.broadcast(
        slice_totals.select(
            F.struct(*group_keys).alias(_GROUP_COLUMN),
            F.struct(*cross_slice_aggs).alias("_outside"),
        )
    )
    merged_aggs = {
        name: agg.merge(local_aggs[name], F.col(f"_outside.{name}"))
        for name, agg in aggs.items()
    }
    joined = sliced.withColumn(_GROUP_COLUMN, F.struct(*group_keys)).join(
        slice_lookup, _GROUP_COLUMN, "left"
    )
    partitioned = (
        joined.repartitionById(num_partitions, _SLICE_COLUMN) if is_large else joined
    )
    return partitioned.withColumns(merged_aggs).drop(
        _GROUP_COLUMN, _SLICE_COLUMN, "_outside"
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    position: str,
    output_column: str,
) -> DataFrame:
    """Add to each event its key's latest version before ``position``, as struct ``output_column``.

    Events and versions are unioned into one sequence rather than joined pairwise, so the work is
    linear even if a key has many of both. Positions must be unique across both inputs. Null keys
    never match a version.
    """
    value_cols = [
        column for column in versions.columns if column not in (*keys, position)
    ]
    version_structs = versions.dropna(subset=list(keys)).select(
        *keys, position, F.struct(position, *value_cols).alias("_version")
    )
    combined = events.unionByName(version_structs, allowMissingColumns=True)
    filled = with_running_aggregates(
        combined, keys, [position], **{output_column: max_before(F.col("_version"))}
    )
    return filled.filter(F.col("_version").isNull()).drop("_version")
