"""Time-range joins, and lookups against dictionary and dimension tables."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
MAX_BROADCAST_BYTES = 10 * 1024 * 1024
MAX_BROADCAST_ROWS = 200_000

BUCKET_COLUMN = "_bucket"


class TimeRangeCondition(NamedTuple):
    """A join condition requiring two time columns to differ by at most ``limit``.

    A time bucket is added to the join key, and each right row is assigned to the one or two
    buckets that its time range overlaps. This spreads a hot key across buckets and only compares
    rows that are close in time.
    """

    left: str
    right: str
    limit: int

    def holds(self) -> Column:
        earliest, latest = self._reach()
        return F.expr(f"{self.left} >= {earliest} AND {self.left} <= {latest}")

    def with_buckets(
        self, left: DataFrame, right: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        left_bucket, first, last = (
            f"{t} div {2 * self.limit + 1}" for t in (self.left, *self._reach())
        )
        valid_right = right.filter(f"{self.right} IS NOT NULL")
        return (
            left.selectExpr("*", f"{left_bucket} AS {BUCKET_COLUMN}"),
            valid_right.selectExpr(
                "*", f"explode(sequence({first}, {last})) AS {BUCKET_COLUMN}"
            ),
        )

    def _reach(self) -> tuple[str, str]:
        return (
            f"coalesce(try_subtract({self.right}, {self.limit}L), {LONG_MIN}L)",
            f"coalesce(try_add({self.right}, {self.limit}L), {LONG_MAX}L)",
        )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *conditions: Column,
) -> DataFrame:
    """Join on the shared ``keys`` and any extra ``conditions``, keeping the left key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        F.expr(f"{key} = {right_key}") for key, right_key in right_keys.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_keys), [*key_conditions, *conditions], how
    )
    return joined.drop(*right_keys.values())


def range_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_range: TimeRangeCondition,
    *conditions: Column,
) -> DataFrame:
    """Inner-join rows with equal ``keys`` within ``time_range``. Supports streaming DataFrames."""
    left, right = time_range.with_buckets(left, right)
    joined = equi_join(
        left, right, [*keys, BUCKET_COLUMN], "inner", time_range.holds(), *conditions
    )
    return joined.drop(BUCKET_COLUMN)


def is_small(lookup: DataFrame) -> bool:
    """Return whether a table is safe to broadcast, based on its plan's size statistics.

    A source without size statistics, such as a database, is treated as large.
    """
    statistics = lookup._jdf.queryExecution().optimizedPlan().stats()
    return int(str(statistics.sizeInBytes())) <= MAX_BROADCAST_BYTES


def has_few_rows(table: DataFrame) -> bool:
    """Return whether a materialized numeric table passes :func:`is_small` and the row limit.

    A numeric row may take only two bytes on disk but takes about a hundred in driver memory.
    """
    return is_small(table) and table.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Broadcast the table if it is small; otherwise Spark shuffles it and splits skewed partitions."""
    return F.broadcast(lookup) if is_small(lookup) else lookup


def with_code_name(
    rows: DataFrame,
    dictionary: DataFrame,
    code_column: str,
    name: str,
    how: str = "inner",
) -> DataFrame:
    """Add the dictionary label for ``code_column`` as ``name``, dropping unknown codes by default."""
    lookup = dictionary.selectExpr("dic_code AS _code", f"dic_name AS {name}")
    return rows.join(
        broadcast_if_small(lookup), F.col(code_column) == F.col("_code"), how
    ).drop("_code")


def enrich(
    rows: DataFrame, dimension: DataFrame, key: str, columns: Mapping[str, str]
) -> DataFrame:
    """Add ``columns`` (output name: dimension column) by joining ``key`` to the dimension's id.

    Unmatched rows are kept, with nulls in the added columns.
    """
    projections = [f"{source} AS {target}" for target, source in columns.items()]
    lookup = dimension.selectExpr("id AS _id", *projections)
    return rows.join(
        broadcast_if_small(lookup), F.col(key) == F.col("_id"), "left"
    ).drop("_id")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
