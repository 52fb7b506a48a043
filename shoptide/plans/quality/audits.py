"""Audits for rows dropped by joins, missing lookup keys and mismatched order totals."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide import codes
from shoptide.functions.clock import local_date_from_seconds
from shoptide.functions.values import amount, sum_or_zero, total
from shoptide.operators.latest import latest_per_key
from shoptide.operators.ordered import max_before, min_after, with_running_aggregates
from shoptide.plans.trade.order_join import ORDER_JOIN_TOLERANCE_SECONDS
from shoptide.plans.trade.refunds import (
    PAYOUT_JOIN_TOLERANCE_SECONDS,
    REFUND_JOIN_TOLERANCE_SECONDS,
)
from shoptide.sources.changes import (
    field,
    filter_inserts,
    is_change,
    is_transition_to,
    filter_by_table,
    is_order_transition_to,
    read_changes,
)
from shoptide.sources.tables import LookupReader, make_lookup_reader
from shoptide.storage import materialize

# Foreign keys in the fact tables, as (source table, field, referenced lookup table).
LOOKUP_REFERENCES = (
    ("cart_info", "source_type", "base_dic"),
    ("order_detail", "source_type", "base_dic"),
    ("payment_info", "payment_type", "base_dic"),
    ("refund_payment", "payment_type", "base_dic"),
    ("order_refund_info", "refund_type", "base_dic"),
    ("order_refund_info", "refund_reason_type", "base_dic"),
    ("comment_info", "appraise", "base_dic"),
    ("order_detail", "sku_id", "dim_sku_info"),
    ("order_refund_info", "sku_id", "dim_sku_info"),
    ("order_info", "province_id", "dim_base_province"),
)


class JoinSpec(NamedTuple):
    """An order join to audit: its tolerance in seconds and its left- and right-side filters."""

    name: str
    limit: int
    is_seeker: Column
    is_partner: Column


def _order_join_specs() -> list[JoinSpec]:
    is_line = is_change("order_detail", "insert")
    is_order = is_change("order_info", "insert")
    is_refund_request = is_change("order_refund_info", "insert")
    is_paid_out = is_transition_to("refund_status", codes.REFUND_PAID_OUT)
    is_payout = is_change("refund_payment", "update") & is_paid_out
    return [
        JoinSpec("order", ORDER_JOIN_TOLERANCE_SECONDS, is_line, is_order),
        JoinSpec(
            "cancel",
            ORDER_JOIN_TOLERANCE_SECONDS,
            is_order_transition_to(codes.ORDER_CANCELLED),
            is_line,
        ),
        JoinSpec(
            "refund",
            REFUND_JOIN_TOLERANCE_SECONDS,
            is_refund_request,
            is_order_transition_to(codes.ORDER_REFUND_OPEN),
        ),
        JoinSpec(
            "payout",
            PAYOUT_JOIN_TOLERANCE_SECONDS,
            is_payout,
            is_order_transition_to(codes.ORDER_REFUNDED),
        ),
    ]


def _order_id() -> Column:
    return F.expr("if(`table` = 'order_info', data.id, data.order_id) AS order_id")


def audit_join_coverage(changes_df: DataFrame) -> DataFrame:
    """Count changes per join and day whose nearest match is in tolerance, beyond it or missing."""
    join_roles = [
        F.when(
            spec.is_seeker | spec.is_partner,
            F.struct(
                F.lit(spec.name).alias("link"),
                F.lit(spec.limit).alias("reach"),
                spec.is_partner.eqNullSafe(True).cast("int").alias("is_partner"),
            ),
        )
        for spec in _order_join_specs()
    ]
    event_counts_df = (
        filter_by_table(
            changes_df,
            "order_info",
            "order_detail",
            "order_refund_info",
            "refund_payment",
        )
        .select(_order_id(), "ts", F.inline(F.array_compact(F.array(join_roles))))
        .groupBy("link", "reach", "order_id", "ts", "is_partner")
        .count()
    )
    right_ts = F.expr("if(is_partner = 1 AND order_id IS NOT NULL, ts, NULL)")
    nearest_matches_df = with_running_aggregates(
        materialize(event_counts_df, "order-moments"),
        ["link", "order_id"],
        ["ts", "is_partner"],
        before=max_before(right_ts),
        after=min_after(right_ts),
    )

    def count_changes_where(condition: str) -> Column:
        return sum_or_zero(F.when(F.expr(condition), F.col("count")))

    return (
        nearest_matches_df.filter("is_partner = 0")
        .withColumn("gap", F.expr("least(ts - before, after - ts)"))
        .groupBy("link", local_date_from_seconds("ts").alias("dt"))
        .agg(
            count_changes_where("gap <= reach").alias("matched_ct"),
            count_changes_where("gap > reach").alias("beyond_ct"),
            count_changes_where("gap IS NULL").alias("orphan_ct"),
            F.max("gap").alias("max_gap"),
        )
    )


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many changes exceed the order joins' time tolerances or have no match at all."""
    return audit_join_coverage(read_changes(spark, data_dir))


def find_missing_lookup_keys(
    changes_df: DataFrame, read_lookup: LookupReader
) -> DataFrame:
    """Return keys missing from their lookup table, with counts and first and last timestamps."""
    reference_structs = [
        F.when(
            F.col("table") == table,
            F.struct(
                F.lit(field_name).alias("field_name"),
                F.lit(lookup).alias("lookup"),
                field(field_name).alias("missing_value"),
            ),
        )
        for table, field_name, lookup in LOOKUP_REFERENCES
    ]
    references_df = (
        filter_inserts(
            changes_df, *sorted({table for table, _, _ in LOOKUP_REFERENCES})
        )
        .select("table", "ts", F.inline(F.array_compact(F.array(reference_structs))))
        .groupBy(
            F.col("table").alias("source_table"),
            "field_name",
            "missing_value",
            "lookup",
        )
        .agg(
            F.count("*").alias("change_ct"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    lookup_dfs = {
        name: read_lookup(name)
        for name in sorted({lookup for _, _, lookup in LOOKUP_REFERENCES})
    }
    key_dfs = [df.select(F.lit(name), df.columns[0]) for name, df in lookup_dfs.items()]
    valid_keys_df = reduce(DataFrame.union, key_dfs).toDF("lookup", "missing_value")
    return (
        references_df.join(valid_keys_df, valid_keys_df.columns, "left_anti")
        .select(references_df.columns)
        .drop("lookup")
    )


def lookup_miss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes and dimension keys referenced by facts but missing from the lookup tables."""
    return find_missing_lookup_keys(
        read_changes(spark, data_dir), make_lookup_reader(spark, data_dir)
    )


def audit_order_amounts(changes_df: DataFrame) -> DataFrame:
    """Return orders with no header, no lines, unparseable amounts or mismatched totals."""
    is_line = F.col("table") == "order_detail"
    raw_amount = F.when(is_line, field("split_total_amount")).otherwise(
        field("order_amount")
    )
    amounts_df = (
        filter_inserts(changes_df, "order_info", "order_detail")
        .select(
            "table",
            "data.id",
            "msg_id",
            _order_id(),
            amount(raw_amount).alias("amount"),
        )
        .filter("id IS NOT NULL")
    )
    orders_df = (
        latest_per_key(amounts_df, ["table", "id"], ["msg_id"])
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.bool_and(is_line).alias("lacks_header"),
            F.bool_or(F.col("amount").isNull()).alias("is_unreadable"),
            F.max(F.when(~is_line, F.col("amount"))).alias("header_amount"),
            F.count_if(is_line).alias("line_ct"),
            total(F.when(is_line, F.col("amount"))).alias("line_amount"),
        )
    )
    problem = (
        F.when(F.col("lacks_header"), "no_header")
        .when(F.col("line_ct") == 0, "no_lines")
        .when(F.col("is_unreadable"), "unreadable")
        .when(F.col("header_amount") != F.col("line_amount"), "mismatch")
    )
    return orders_df.select(
        "order_id", problem.alias("problem"), "header_amount", "line_ct", "line_amount"
    ).filter("problem IS NOT NULL")


def order_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose header and line totals differ, making province and SKU sums diverge."""
    return audit_order_amounts(read_changes(spark, data_dir))
