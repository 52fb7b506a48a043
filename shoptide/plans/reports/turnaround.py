"""Refund turnaround time from request to payout, and open refund requests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide import codes
from shoptide.functions.clock import local_date_from_seconds
from shoptide.functions.values import safe_divide, total
from shoptide.operators.joins import union_by_name, with_code_name
from shoptide.operators.ordered import min_after, with_running_aggregates
from shoptide.sources.changes import (
    amount_field,
    field,
    fields,
    get_earliest_change_per_id,
    filter_inserts,
    filter_status_transitions,
    get_valid_changes,
)
from shoptide.storage import materialize
from shoptide.streaming.tables import SnapshotTable
from shoptide.streaming.warehouse import Warehouse, create_scratch_warehouse

REFUND_TYPE_COLUMNS = ("refund_type", "refund_reason_type")


def refund_waits(changes: DataFrame) -> DataFrame:
    """Return each refund request with ``wait``, the seconds to the next payout for its order and SKU."""
    keys = ["order_id", "sku_id"]
    requests = get_earliest_change_per_id(
        filter_inserts(changes, "order_refund_info"),
        *fields(*keys, "user_id"),
        *[
            field(type_col).alias(f"{type_col}_code")
            for type_col in REFUND_TYPE_COLUMNS
        ],
        amount_field("refund_amount"),
    )
    payout_changes = filter_status_transitions(
        changes, "refund_payment", "refund_status", codes.REFUND_PAID_OUT
    )
    payouts = payout_changes.select(
        *fields(*keys), "ts", "msg_id", F.lit(1).alias("is_payout")
    )
    events = union_by_name(requests.withColumn("is_payout", F.lit(0)), payouts.dropna())
    next_payout_ts = min_after(F.when(F.col("is_payout") == 1, F.col("ts")))
    sort_keys = ["ts", "is_payout", "msg_id"]
    with_next_payout = with_running_aggregates(
        materialize(events, "refund-events"), keys, sort_keys, payout_ts=next_payout_ts
    )
    return with_next_payout.filter("is_payout = 0").selectExpr(
        *requests.columns, "payout_ts - ts AS wait"
    )


def summarize_refund_turnaround(
    requests: DataFrame, code_lookup: DataFrame
) -> DataFrame:
    """Aggregate :func:`refund_waits` output. The exact median sorts only distinct wait times."""
    keys = ["dt", *[f"{type_col}_code" for type_col in REFUND_TYPE_COLUMNS]]
    group_window = Window.partitionBy(*keys)
    reaches_median = 2 * F.sum("paid").over(group_window.orderBy("wait")) >= F.sum(
        "paid"
    ).over(group_window)
    report = (
        requests.withColumn("dt", local_date_from_seconds("ts"))
        .groupBy(*keys, "wait")
        .agg(F.count("*"), F.count("wait"), total("refund_amount"))
        .toDF(*keys, "wait", "requests", "paid", "amount")
        .withColumn("has_half", reaches_median)
        .groupBy(*keys)
        .agg(
            F.sum("requests").alias("request_ct"),
            F.sum(F.col("requests") - F.col("paid")).alias("open_ct"),
            total(F.when(F.col("wait").isNull(), F.col("amount"))).alias("open_amount"),
            safe_divide(F.expr("sum(double(wait) * paid)"), F.sum("paid")).alias(
                "mean_seconds"
            ),
            F.min(F.when(F.col("has_half"), F.col("wait"))).alias("median_seconds"),
            F.max("wait").alias("max_seconds"),
        )
    )
    measure_cols = report.columns[len(keys) :]
    for type_col in REFUND_TYPE_COLUMNS:
        report = with_code_name(
            report, code_lookup, f"{type_col}_code", f"{type_col}_name", "left"
        )
    dimension_cols = [
        f"{type_col}_{suffix}"
        for type_col in REFUND_TYPE_COLUMNS
        for suffix in ("code", "name")
    ]
    return report.select("dt", *dimension_cols, *measure_cols)


def open_refund_table(warehouse: Warehouse) -> SnapshotTable:
    schema = (
        "id string, order_id string, sku_id string, user_id string, refund_type_code string, "
        "refund_reason_type_code string, refund_amount decimal(16,2), ts bigint"
    )
    return warehouse.layer(SnapshotTable, "dwd_trade_refund_open", schema, keys=["id"])


def rebuild_open_refunds(warehouse: Warehouse) -> DataFrame:
    """Rebuild the open refund table and return the turnaround report for all requests."""
    requests = refund_waits(get_valid_changes(warehouse.topic_so_far("topic_db")))
    requests = materialize(requests, "refund-waits")
    open_refund_table(warehouse).rebuild(requests.filter("wait IS NULL"))
    return summarize_refund_turnaround(requests, warehouse.lookup("base_dic"))


def refund_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refund turnaround times and open request totals per day, type and reason."""
    return rebuild_open_refunds(create_scratch_warehouse(spark, data_dir))
