"""Status transition counts for orders, payments, coupons and refunds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.clock import local_date_from_seconds
from shoptide.operators.joins import with_code_name
from shoptide.sources.changes import read_changes, filter_updates
from shoptide.sources.tables import read_table

STATUS_COLUMNS = {
    "order_info": "order_status",
    "payment_info": "payment_status",
    "coupon_use": "coupon_status",
    "order_refund_info": "refund_status",
    "refund_payment": "refund_status",
}


def count_status_transitions(changes: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Count updates and distinct updated rows per day, table and status transition."""
    status_col_by_table = F.create_map(
        [F.lit(name) for pair in STATUS_COLUMNS.items() for name in pair]
    )
    status_col = status_col_by_table[F.col("table")]
    counts = (
        filter_updates(changes, *STATUS_COLUMNS)
        .filter(F.col("old")[status_col].isNotNull())
        .groupBy(
            local_date_from_seconds("ts").alias("dt"),
            F.col("table").alias("source_table"),
            F.col("old")[status_col].alias("from_status"),
            F.col("data")[status_col].alias("to_status"),
        )
        .agg(
            F.count("*").alias("change_ct"), F.count_distinct("data.id").alias("row_ct")
        )
    )
    enriched = with_code_name(
        counts, code_lookup, "from_status", "from_name", how="left"
    )
    enriched = with_code_name(enriched, code_lookup, "to_status", "to_name", how="left")
    return enriched.select(
        *counts.columns[:4], "from_name", "to_name", "change_ct", "row_ct"
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of updates that changed a status, with the old and new status names."""
    return count_status_transitions(
        read_changes(spark, data_dir), read_table(spark, data_dir, "base_dic")
    )
