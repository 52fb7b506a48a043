"""Shared column expressions and helpers for joining operator results back to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.operators.joins import LONG_MAX, is_small

# Names of the columns returned by ``document_key``.
DOC_KEY_COLUMNS = ("doc", "version")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``num_folds``; false for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key(*extra_cols: str) -> list[Column]:
    """Return two non-null integer columns that identify and order documents.

    Ids may be null or duplicated: rows are the same document if they match on ``doc_id``, ``text``
    and ``extra_cols``. A 32-bit hash distinguishes the few texts that share an id. Any number of
    documents may have a null id, so they get a surrogate id from an additional 48-bit hash, which
    also spreads them across tasks. These documents sort last.
    """
    content = [null_to_empty("text"), *extra_cols]
    surrogate_id = LONG_MAX - F.shiftrightunsigned(F.xxhash64(*content), 16)
    return [
        F.coalesce(F.col("doc_id").cast("long"), surrogate_id).alias("doc"),
        F.hash(*content).alias("version"),
    ]


def join_by_document_key(
    documents: DataFrame,
    lookup_df: DataFrame,
    *extra_cols: str,
    fits: Callable[[DataFrame], bool] = is_small,
) -> tuple[DataFrame, Column]:
    """Left-join documents to a materialized table that is unique on ``document_key(*extra_cols)``.

    The lookup row is added as one struct column, null for unmatched documents. That column is also
    returned for the caller to read and then drop. The table is broadcast if ``fits`` returns true.
    """
    key_col = unique_column_name(documents, "key")
    lookup_col = unique_column_name(documents, "facts")
    keyed = documents.withColumn(key_col, F.struct(*document_key(*extra_cols)))
    packed = lookup_df.select(F.struct("*").alias(lookup_col))
    join_condition = [
        F.col(key_col)[field] == F.col(lookup_col)[field] for field in DOC_KEY_COLUMNS
    ]
    joined = keyed.join(
        F.broadcast(packed) if fits(lookup_df) else packed, join_condition, "left"
    )
    return joined.drop(key_col), F.col(lookup_col)
