"""Deduplicate to one row per key. Partial aggregation reduces hot keys before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [f"`{name}`" for name in df.columns if name not in keys]
    deduped = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return deduped.select(
        [name if name in keys else f"_row.`{name}`" for name in df.columns]
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key when sorted by ``order`` ascending, nulls first."""
    return _select_row_per_key(df, keys, order, F.max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted by ``order`` ascending, nulls first."""
    return _select_row_per_key(df, keys, order, F.min_by)
