"""A bounded-size Misra-Gries frequent-items summary, merged batch by batch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "item string, lower_bound bigint, total bigint"


def merge_frequent_items(
    summary: DataFrame, counts: DataFrame, capacity: int
) -> DataFrame:
    """Merge a batch's exact ``(item, count)`` rows into a summary of ``capacity`` counters.

    The top counters are kept, each decremented by the largest evicted count. Every decrement
    applies equally to ``capacity + 1`` items, so ``lower_bound`` underestimates the true count by
    at most ``total / (capacity + 1)`` (Agarwal et al., Mergeable Summaries, 2012).
    ``counts`` is read twice.
    """
    total = sum(
        df.agg(measure).first()[0] or 0
        for df, measure in ((summary, F.max("total")), (counts, F.sum("count")))
    )
    sort_order = [F.desc("count"), F.asc("item")]
    top_counters = (
        summary.selectExpr("item", "lower_bound AS count")
        .unionByName(counts)
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
        .orderBy(sort_order)
        .limit(capacity + 1)
    )
    # The window is unpartitioned, but it only covers the top capacity + 1 counters.
    window = Window.orderBy(sort_order).rowsBetween(-capacity, capacity)
    decrement = F.coalesce(F.nth_value("count", capacity + 1).over(window), F.lit(0))
    return top_counters.select(
        "item",
        (F.col("count") - decrement).alias("lower_bound"),
        F.lit(total).cast("long").alias("total"),
    )
