"""Hot key detection and salted joins for skewed data.

Spark's built-in skew join handling relies on compressed sizes, so it misses skew from duplicate
messages, which compress very well. This module detects skew by sampling rows instead. The sample
only affects partitioning, never the results.
"""

from collections import Counter
from collections.abc import Sequence, Set
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.operators.joins import (
    BUCKET_COLUMN,
    TimeRangeCondition,
    equi_join,
    is_small,
    union_by_name,
)

SAMPLES_PER_SLICE = 20
MIN_SLICES = 64
MAX_SLICES = 16_384
# Up to this many rows, processing in a single task is faster than planning a split.
MIN_SLICE_ROWS = 10_000
# Target amount of data to sort per task, in uncompressed bytes.
TASK_BYTES = 64 * 1024 * 1024

_SALT_COLUMN = "_salt"


class HotKeys(NamedTuple):
    """Hashes of the hot join keys on each side of a join."""

    left: Set[int] = frozenset()
    right: Set[int] = frozenset()


class JoinSpec(NamedTuple):
    """The two sides of a join, its join keys and an optional time range condition."""

    left: DataFrame
    right: DataFrame
    keys: Sequence[str]
    within: TimeRangeCondition | None = None

    def bucketed(self) -> tuple[DataFrame, DataFrame, Sequence[str]]:
        """Return both sides and the join keys, adding a time bucket if a time range is set."""
        if self.within is None:
            return self.left, self.right, self.keys
        return *self.within.with_buckets(self.left, self.right), [
            *self.keys,
            BUCKET_COLUMN,
        ]


class Bulk(NamedTuple):
    """A table's row count and the number of tasks needed at ``TASK_BYTES`` per task."""

    rows: int
    tasks: int

    @classmethod
    def of(cls, table: DataFrame) -> "Bulk":
        """Estimate table size as 8 bytes per value plus the length of string and binary values."""
        var_length_cols = [
            name for name, dtype in table.dtypes if dtype in ("string", "binary")
        ]
        lengths = [
            F.zeroifnull(F.octet_length(f"`{name}`")) for name in var_length_cols
        ]
        row_bytes = sum(lengths, F.lit(8 * len(table.columns)).cast("long"))
        row_count, total_bytes = table.agg(
            F.count("*"), F.zeroifnull(F.sum(row_bytes))
        ).first()
        return cls(row_count, ceil(total_bytes / TASK_BYTES))


def partition_count(rows: DataFrame, min_tasks: int = 1) -> int:
    """Return the session's shuffle partition count or ``min_tasks``, whichever is larger."""
    return max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), min_tasks
    )


def slice_count(rows: DataFrame, min_tasks: int = 1) -> int:
    """Return the number of equal slices to split a table into, several per shuffle partition."""
    return min(max(4 * partition_count(rows, min_tasks), MIN_SLICES), MAX_SLICES)


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})" if keys else "0L"


def key_hash(keys: Sequence[str]) -> Column:
    return F.expr(_key_hash_sql(keys))


def has_key_hash(keys: Sequence[str], hashes: Set[int]) -> Column:
    """Check if the key hash is in ``hashes``. Uses SQL, as ``isin`` makes a JVM call per value."""
    if not hashes:
        return F.lit(False)
    return F.expr(
        f"{_key_hash_sql(keys)} IN ({', '.join(f'{h}L' for h in sorted(hashes))})"
    )


def sample_hot_rows(
    rows: DataFrame,
    keys: Sequence[str],
    numeric_cols: Sequence[str] = (),
    table_size: Bulk | None = None,
) -> list[tuple[int, ...]]:
    """Return sorted ``(key hash, *numeric_cols)`` for sampled rows whose key exceeds one slice.

    Samples about ``SAMPLES_PER_SLICE`` rows per slice, regardless of the row count. If
    ``table_size`` is given, the number of slices scales with its task count.
    """
    row_count, num_tasks = table_size or (rows.count(), 1)
    if row_count <= MIN_SLICE_ROWS:
        return []
    fraction = min(
        1.0,
        SAMPLES_PER_SLICE
        / max(row_count / slice_count(rows, num_tasks), MIN_SLICE_ROWS),
    )
    sample = (
        rows.select(key_hash(keys), *numeric_cols).sample(fraction, seed=0).collect()
    )
    key_counts = Counter(row[0] for row in sample)
    return sorted(
        tuple(row) for row in sample if key_counts[row[0]] > SAMPLES_PER_SLICE
    )


def _find_hot_key_hashes(*key_dfs: DataFrame) -> list[set[int]]:
    """Return the hot key hashes for each DataFrame of key columns, using one shared sample."""
    hashed_dfs = [
        df.select(F.lit(index).alias("number"), key_hash(df.columns).alias("hash"))
        for index, df in enumerate(key_dfs)
    ]
    hot_hashes: list[set[int]] = [set() for _ in key_dfs]
    for _, index, hash_value in sample_hot_rows(
        union_by_name(*hashed_dfs), ["number", "hash"], ["number", "hash"]
    ):
        hot_hashes[index].add(hash_value)
    return hot_hashes


def has_hot_value(rows: DataFrame, *exprs: Column) -> bool:
    """Return whether any expression has a value that occurs in more rows than fit in a slice."""
    return any(
        _find_hot_key_hashes(*[rows.select(expr.alias("value")) for expr in exprs])
    )


def find_hot_keys(*specs: JoinSpec) -> list[HotKeys]:
    """Detect the hot keys of several joins from one sample. Scans each side's join keys twice."""
    bucketed = [spec.bucketed() for spec in specs]
    hot_hashes = _find_hot_key_hashes(
        *[side.select(*keys) for *sides, keys in bucketed for side in sides]
    )
    return [HotKeys(*pair) for pair in zip(hot_hashes[::2], hot_hashes[1::2])]


def _add_salt(
    rows: DataFrame,
    keys: Sequence[str],
    salts: int,
    scattered: Set[int],
    copied: Set[int],
) -> DataFrame:
    """Assign one salt per row for ``scattered`` keys; replicate ``copied`` keys to every salt."""
    row_salt = F.pmod(F.xxhash64(*rows.columns), F.lit(salts))
    salt_values = (
        F.when(has_key_hash(keys, scattered), F.array(row_salt))
        .when(has_key_hash(keys, copied), F.sequence(F.lit(0), F.lit(salts - 1)))
        .otherwise(F.array(F.lit(0)))
    )
    return rows.withColumn(_SALT_COLUMN, F.explode(salt_values))


def _join_with_salt(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: HotKeys,
    *conditions: Column,
) -> DataFrame:
    if hot.left or hot.right:
        salts = slice_count(left)
        left = _add_salt(left, keys, salts, scattered=hot.left, copied=hot.right)
        right = _add_salt(right, keys, salts, scattered=hot.right, copied=hot.left)
        keys = [*keys, _SALT_COLUMN]
    return equi_join(left, right, keys, how, *conditions).drop(
        _SALT_COLUMN, BUCKET_COLUMN
    )


def salted_join(
    spec: JoinSpec, how: str = "inner", hot: HotKeys | None = None
) -> DataFrame:
    """Perform an inner, left or left anti join, salting the hot keys on either side.

    Only rows matching a hot key are replicated. The salt is a hash of the row so that task retries
    are deterministic; rows should therefore include an id. If ``hot`` is omitted, detecting hot
    keys rescans the inputs, so pass materialized or cached DataFrames.
    """
    hot = hot or find_hot_keys(spec)[0]
    hot = HotKeys(hot.left, hot.right - hot.left)
    left, right, keys = spec.bucketed()
    time_conditions, time_cols = (
        ([spec.within.holds()], [spec.within.right]) if spec.within else ([], [])
    )
    if how == "inner" or not hot.right:
        return _join_with_salt(left, right, keys, how, hot, *time_conditions)

    # A replicated left row may match under one salt but not another, so find the unmatched rows
    # with a separate anti join against the deduplicated right side.
    right_keys_df = right.select(*keys, *time_cols).distinct()
    unmatched_df = _join_with_salt(
        left, right_keys_df, keys, "left_anti", HotKeys(hot.left), *time_conditions
    )
    if how == "left_anti":
        return unmatched_df
    return union_by_name(
        _join_with_salt(left, right, keys, "inner", hot, *time_conditions), unmatched_df
    )


def shuffled_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *conditions: Column,
) -> DataFrame:
    """Join to a large lookup table with few rows per key, salting the hot keys in ``rows``."""
    return _join_with_salt(
        rows,
        lookup_df,
        keys,
        how,
        HotKeys(*_find_hot_key_hashes(rows.select(*keys))),
        *conditions,
    )


def salted_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with unique keys, broadcasting it if small and salting otherwise.

    ``how`` also accepts ``left_semi``. ``rows`` may be scanned more than once.
    """
    if is_small(lookup_df):
        return equi_join(rows, F.broadcast(lookup_df), keys, how)
    return shuffled_lookup(rows, lookup_df, keys, how)
