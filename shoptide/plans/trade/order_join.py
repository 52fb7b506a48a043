"""Build wide order rows by joining each order line to its order changes, activity and coupon.

A line has a wide row for every change to its order. Consumers filter for the changes they need,
such as placement or cancellation, and keep the latest one.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide import codes
from shoptide.functions.values import TOTAL_TYPE
from shoptide.operators.joins import TimeRangeCondition, with_code_name
from shoptide.operators.latest import latest_per_key
from shoptide.operators.skew import (
    HotKeys,
    JoinSpec,
    find_hot_keys,
    has_hot_value,
    salted_join,
)
from shoptide.sources.changes import (
    amount_field,
    field,
    fields,
    is_change,
    filter_by_table,
    filter_by_change_type,
    quantity_field,
    read_changes,
)
from shoptide.sources.tables import read_table
from shoptide.storage import materialize

# An order may stay unpaid for 15 minutes; the extra five seconds allow for clock skew.
ORDER_JOIN_TOLERANCE_SECONDS = 905

# IDs of the four source messages joined into a wide row.
MESSAGE_IDS = ("oi_msg_id", "od_msg_id", "act_msg_id", "cou_msg_id")
# Sort order for picking a line's latest wide row. Matched rows rank above unmatched ones.
VERSION_ORDER = ("oi_ts", *MESSAGE_IDS)

# Join key for each right-side input, by column prefix. Order changes are joined last because a
# line matches several of them.
JOIN_KEYS = {"act": "id", "cou": "id", "oi": "order_id"}


def order_events(changes: DataFrame, with_discounts: bool = True) -> DataFrame:
    """Extract typed events for the wide log in a single pass over the CDC feed.

    Each row populates one struct, named after its column prefix in the wide log: ``od`` for an
    order line, ``oi`` for an order change and, if ``with_discounts`` is set, ``act`` for an
    activity and ``cou`` for a coupon.
    """
    line = F.struct(
        *fields("id", "order_id", "sku_id", "sku_name", "create_time", "source_id"),
        field("source_type").alias("source_code"),
        quantity_field("sku_num"),
        amount_field("order_price"),
        *[
            amount_field(f"split_{amount_type}_amount")
            for amount_type in ("total", "activity", "coupon")
        ],
    )
    header = F.struct(
        field("id").alias("order_id"),
        *fields("order_status", "user_id", "operate_time", "province_id"),
        F.col("type").alias("change_type"),
        F.col("old.order_status").alias("old_order_status"),
    )
    structs_by_table = {"order_detail": ("od", line), "order_info": ("oi", header)}
    if with_discounts:
        line_id = field("order_detail_id").alias("id")
        activity = F.struct(line_id, *fields("activity_id", "activity_rule_id"))
        coupon = F.struct(line_id, *fields("coupon_id", "coupon_use_id"))
        structs_by_table["order_detail_activity"] = ("act", activity)
        structs_by_table["order_detail_coupon"] = ("cou", coupon)
    columns = [
        F.when(F.col("table") == table, struct).alias(prefix)
        for table, (prefix, struct) in structs_by_table.items()
    ]
    is_relevant_change = (F.col("type") == "insert") | is_change("order_info", "update")
    return (
        filter_by_table(changes, *structs_by_table)
        .filter(is_relevant_change)
        .select("msg_id", "ts", *columns)
    )


class JoinSide(NamedTuple):
    """A right-side input to join to order lines, with the hot keys of that join."""

    prefix: str
    rows: DataFrame
    hot: HotKeys = HotKeys()

    def against(self, lines: DataFrame, tolerance_seconds: int) -> JoinSpec:
        time_range = TimeRangeCondition("od_ts", f"{self.prefix}_ts", tolerance_seconds)
        return JoinSpec(lines, self.rows, [JOIN_KEYS[self.prefix]], time_range)


class OrderJoinInputs(NamedTuple):
    """The order lines, right-side inputs and join tolerance in seconds for the wide log."""

    lines: DataFrame
    partners: Sequence[JoinSide]
    limit: int


def _has_hot_key(events: DataFrame) -> bool:
    """Check for any hot order or line ID, which is cheaper than detecting hot keys per join."""

    def hash_join_key(key: str) -> Column:
        prefixes = [
            name
            for name in events.columns
            if name == "od" or JOIN_KEYS.get(name) == key
        ]
        # A null ID can also be a hot key. Event types without this key use their unique msg_id.
        when_clauses = [
            f"WHEN {name} IS NOT NULL THEN xxhash64({name}.{key})" for name in prefixes
        ]
        return F.expr(f"CASE {' '.join(when_clauses)} ELSE msg_id END")

    return has_hot_value(events, hash_join_key("order_id"), hash_join_key("id"))


def build_order_join_inputs(
    events: DataFrame,
    code_lookup: DataFrame,
    tolerance_seconds: int = ORDER_JOIN_TOLERANCE_SECONDS,
) -> OrderJoinInputs:
    """Split :func:`order_events` into join inputs, dropping lines with an unknown source type.

    ``events`` is read more than once.
    """

    def extract_events(prefix: str) -> DataFrame:
        return events.filter(f"{prefix} IS NOT NULL").selectExpr(
            f"msg_id AS {prefix}_msg_id", f"ts AS {prefix}_ts", f"{prefix}.*"
        )

    lines = extract_events("od")
    sides = [
        JoinSide(prefix, extract_events(prefix))
        for prefix in JOIN_KEYS
        if prefix in events.columns
    ]
    if _has_hot_key(events):
        hot_keys_per_side = find_hot_keys(
            *[side.against(lines, tolerance_seconds) for side in sides]
        )
        sides = [
            side._replace(hot=hot_keys)
            for side, hot_keys in zip(sides, hot_keys_per_side)
        ]
    original_amount = (F.col("order_price") * F.col("sku_num")).cast(TOTAL_TYPE)
    lines = with_code_name(lines, code_lookup, "source_code", "source_type").drop(
        "source_code"
    )
    return OrderJoinInputs(
        lines.withColumn("split_original_amount", original_amount),
        sides,
        tolerance_seconds,
    )


def build_wide_rows(parts: OrderJoinInputs) -> DataFrame:
    """Left join order lines to activities and coupons, and inner join them to order changes.

    A right-side hot key can fan a line out enough to skew later joins, so hot keys are detected
    again for every join that follows.
    """
    joined, has_fan_out = parts.lines, False
    for side in parts.partners:
        hot_keys = side.hot
        if has_fan_out:
            joined = materialize(joined, "order-lines")
            hot_keys = None
        how = "inner" if side.prefix == "oi" else "left"
        joined = salted_join(side.against(joined, parts.limit), how, hot_keys)
        has_fan_out |= bool(side.hot.right)
    return joined.drop("act_ts", "cou_ts")


def is_placement() -> Column:
    return F.col("change_type") == "insert"


def is_cancellation() -> Column:
    is_cancelled = F.col("order_status") == codes.ORDER_CANCELLED
    return (
        (F.col("change_type") == "update")
        & is_cancelled
        & F.col("old_order_status").isNotNull()
    )


def get_latest_wide_rows(
    parts: OrderJoinInputs, is_wanted: Column, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return each line's latest wide row among the order changes that satisfy ``is_wanted``.

    Right-side inputs are deduplicated by join key and second before the join, since only the last
    message in each group can be selected. This bounds join fan-out regardless of duplicates.
    """

    def deduplicate_side(prefix: str, df: DataFrame, hot_keys: HotKeys) -> JoinSide:
        filtered = df.filter(is_wanted) if prefix == "oi" else df
        latest = latest_per_key(
            filtered, [JOIN_KEYS[prefix], f"{prefix}_ts"], [f"{prefix}_msg_id"]
        )
        return JoinSide(prefix, latest, HotKeys(hot_keys.left))

    deduped_sides = [deduplicate_side(*side) for side in parts.partners]
    wide_rows = build_wide_rows(
        OrderJoinInputs(
            parts.lines.filter("id IS NOT NULL"), deduped_sides, parts.limit
        )
    )
    return latest_per_key(
        wide_rows, keys, [name for name in VERSION_ORDER if name in wide_rows.columns]
    )


def placed_lines(parts: OrderJoinInputs) -> DataFrame:
    return get_latest_wide_rows(parts, is_placement())


def cancelled_lines(parts: OrderJoinInputs) -> DataFrame:
    return get_latest_wide_rows(parts, is_cancellation())


def _materialize_join_inputs(
    changes: DataFrame, data_dir: str, with_discounts: bool
) -> OrderJoinInputs:
    events = materialize(order_events(changes, with_discounts), "order-events")
    return build_order_join_inputs(
        events, read_table(changes.sparkSession, data_dir, "base_dic")
    )


def read_order_join_inputs(
    spark: SparkSession, data_dir: str, with_discounts: bool = False
) -> OrderJoinInputs:
    """Read all order join inputs for batch reports. Activities and coupons only add ID columns."""
    return _materialize_join_inputs(
        read_changes(spark, data_dir), data_dir, with_discounts
    )


def read_placed_lines(
    spark: SparkSession, data_dir: str, with_discounts: bool = False
) -> DataFrame:
    """Read all :func:`placed_lines` from inserts, for reports that do not need order updates."""
    inserts = filter_by_change_type(read_changes(spark, data_dir), "insert")
    return placed_lines(_materialize_join_inputs(inserts, data_dir, with_discounts))
