"""End-to-end job and report tests, using synthetic messages and hand-written expected rows."""

import json
from dataclasses import replace
from datetime import timedelta
from functools import partial
from glob import glob
from pathlib import Path

import pytest
from shoptide.plans.quality import partitions
from shoptide.plans.quality.intake import quarantine_log, start_quarantine
from shoptide.plans.reports import baskets, conversion, turnaround
from shoptide.plans.trade import orders, payments, stock
from shoptide.plans.traffic import log_split, windows
from shoptide.plans.traffic.bounces import start_bounces
from shoptide.plans.traffic.unique_visitors import start_unique_visitors
from shoptide.sources import kafka
from shoptide.sources.tables import table_glob
from shoptide.streaming.warehouse import catch_up
from tests.support.compare import assert_same_rows
from tests.support.topics import DAY, DAY_MS, MIDNIGHT, T0_MS, insert, update, view

pytestmark = pytest.mark.slow


def make_order_inserts(order_id, seconds=0, **line_fields):
    line = {"id": order_id, "order_id": order_id, "source_type": "2401", **line_fields}
    return insert("order_info", seconds, id=order_id, user_id=1), insert(
        "order_detail", seconds, **line
    )


@pytest.fixture
def shop(inbox):
    inbox.store("base_dic", ("2401", "search"))
    return inbox


def test_log_split_preserves_unknown_fields_and_number_formatting(warehouse, inbox):
    ts = T0_MS + DAY_MS
    common = '"common":{"mid":"m","vc":2.10,"is_new":"1","sid":{"is_new":1}}'
    inbox.send(
        "topic_log",
        f'{{{common},"start":{{"cold":true}},"err":{{"line":7.0}},"ts":{T0_MS}}}',
        f'{{{common},"page":{{"item":12345678.50,"source_type":"ad"}},"test":[1],"msg_id":"own",'
        f'"actions":[{{"ts":1,"force":0.50}}],"displays":[{{"pos":4,"size":{{"w":2}}}}],'
        f'"ts":{ts}}}',
    )
    catch_up(warehouse, log_split.start_log_split)

    def read_output(output):
        files = glob(f"{log_split.traffic_log(warehouse, output).path}/*/part-*")
        return [
            json.loads(line)
            for name in files
            for line in Path(name).read_text().splitlines()
        ]

    device = {"mid": "m", "vc": "2.10", "is_new": "1", "sid": {"is_new": 1}}
    page = {"item": "12345678.50", "source_type": "ad"}
    context = {"msg_id": 20, "common": device | {"is_new": "0"}, "page": page, "ts": ts}
    assert {output: read_output(output) for output in log_split.OUTPUTS} == {
        "start": [
            {"msg_id": 10, "common": device, "start": {"cold": True}, "ts": T0_MS}
        ],
        "error": [{"msg_id": 10, "line": "7.0"}],
        "page": [context | {"test": [1], "_msg_id": "own"}],
        "action": [context | {"pos": 1, "force": "0.50"}],
        "display": [context | {"pos": 1, "_pos": 4, "size": {"w": 2}}],
    }


def test_late_cancellations_and_payments_count_only_for_placed_orders(spark, shop):
    placed_orders = [make_order_inserts(n, split_total_amount=n) for n in (1, 2, 4, 8)]
    cancel = partial(
        update, "order_info", old={"order_status": "1001"}, order_status="1003"
    )
    pay = partial(update, "payment_info", old={}, payment_status="1602")
    _, orphan_line = make_order_inserts(16, split_total_amount=16)
    shop.send(
        "topic_db",
        *[message for order in placed_orders for message in order],
        orphan_line,
    )
    shop.send("topic_db", cancel(906, id=1), cancel(DAY + 1, id=2), cancel(1, id=16))
    shop.send(
        "topic_db", pay(DAY, order_id=4), pay(DAY, order_id=4), pay(1, order_id=16)
    )
    outcomes = conversion.order_outcomes_daily(spark, shop.path).drop("dt")
    assert_same_rows(outcomes, [(4, 15, 1, 4, 2, 3)])


def test_late_payment_joins_latest_row_from_wide_log(spark, warehouse, shop):
    def process_changes(*changes):
        shop.send("topic_db", *changes)
        catch_up(warehouse, orders.start_wide_orders, payments.start_paid_lines)
        return (
            payments.paid_table(warehouse)
            .read()
            .select("sku_name", "activity_id", "coupon_id")
        )

    activity = insert(
        "order_detail_activity", 1, order_detail_id="a", activity_id="sale"
    )
    coupon = insert("order_detail_coupon", 2, order_detail_id="a", coupon_id="gift")
    payment = update(
        "payment_info",
        DAY,
        {},
        order_id="a",
        payment_status="1602",
        payment_type="2401",
    )
    assert_same_rows(
        process_changes(
            *make_order_inserts("a", sku_name="tea"), *make_order_inserts("unpaid")
        ),
        [],
    )
    assert_same_rows(process_changes(activity, payment), [("tea", "sale", None)])
    assert_same_rows(process_changes(coupon), [("tea", "sale", "gift")])
    assert (
        "sku_name"
        not in spark.read.parquet(warehouse.state("paid_lines", "history")).columns
    )


def test_cart_addition_is_not_abandoned_before_24_hours_elapse(spark, shop):
    add_item = partial(insert, "cart_info", user_id=1, source_type="2401")
    shop.send(
        "topic_db", add_item(0, sku_id=1), add_item(1, sku_id=2), add_item(2, sku_id=3)
    )
    shop.send("topic_db", *make_order_inserts("o", DAY + 1, sku_id=3))
    report = conversion.cart_abandonment_daily(spark, shop.path).drop(
        "dt", "source_type"
    )
    assert_same_rows(report, [(3, 1, 1, 0.5)])


def test_partitions_merge_by_broker_time_even_if_one_lags(
    spark, warehouse, inbox, tmp_path
):
    warehouse = replace(warehouse, input=str(tmp_path / "broker"))
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"

    def ingest(*messages):
        records = [
            (
                None,
                text.encode(),
                partition,
                offset,
                MIDNIGHT + timedelta(seconds=seconds),
            )
            for text, partition, offset, seconds in messages
        ]
        batch_df = kafka.to_partitioned_messages(
            spark.createDataFrame(records, schema)
        ).coalesce(1)
        batch_df.write.parquet(f"{warehouse.input}/topic_db.parquet", mode="append")
        catch_up(warehouse, partial(partitions.start_partition_intake, partitions=2))

    def read_ingested():
        messages = replace(warehouse, input=warehouse.output).topic_so_far("topic_db")
        return dict(messages.select("msg_id", "payload").collect())

    ingest(("b", 1, 0, 5), ("c", 1, 1, 2), ("f", 1, 2, 9))
    assert read_ingested() == {}
    ingest(("a", 0, 0, 5), ("d", 0, 1, 6))
    assert read_ingested() == dict(enumerate("abc", 1))
    ingest(("e", 0, 2, 1))
    for _ in range(2):
        partitions.flush_partition_intake(warehouse)
    ingest(("g", 0, 3, 10), ("held", 0, 4, 11), ("held", 1, 3, 12))
    assert read_ingested() == dict(enumerate("abcdefg", 1))

    path = table_glob(warehouse.output, "topic_db")
    catch_up(
        replace(warehouse, input=inbox.path, topic_paths={"topic_db": path}),
        start_quarantine,
    )
    assert quarantine_log(warehouse).read().count() == 7


def test_stock_alert_clears_when_sales_leave_lookback_window(warehouse, shop):
    jobs = (
        orders.start_wide_orders,
        orders.start_placed_lines,
        stock.start_stock_alerts,
    )

    def get_alerts_after(*changes):
        shop.send("topic_db", *changes)
        alerts = stock.alert_table(catch_up(warehouse, *jobs)).read()
        return alerts.select("sku_id", "stock_left", "days_left", "alert")

    shop.send(
        "topic_stock", *[insert("sku_stock", 0, sku_id=sku, stock=9) for sku in "ab"]
    )
    first_sale = make_order_inserts(1, 1, sku_id="a", sku_num=3)
    assert_same_rows(get_alerts_after(*first_sale), [("a", 6, 14.0, "low")])
    next_week_sale = make_order_inserts(2, 1 + 7 * DAY, sku_id="b", sku_num=10)
    assert_same_rows(get_alerts_after(*next_week_sale), [("b", -1, 0.0, "sold_out")])


def test_refund_stays_open_until_payout_at_or_after_request(warehouse, inbox):
    request = partial(insert, "order_refund_info", order_id=1, sku_id=1)
    payout = {"order_id": 1, "sku_id": 1, "refund_status": "0702"}
    inbox.send(
        "topic_db", request(0, id=1), request(DAY, id=2), request(DAY + 1, id="open")
    )
    inbox.send(
        "topic_db", update("refund_payment", DAY, {"refund_status": "0701"}, **payout)
    )
    report = turnaround.rebuild_open_refunds(warehouse).select("open_ct", "max_seconds")
    assert_same_rows(report, [(0, DAY), (1, 0)])
    assert_same_rows(
        turnaround.open_refund_table(warehouse).read().select("id"), [("open",)]
    )


def test_large_basket_is_not_exploded_into_pairs(spark):
    large_df = spark.range(100_000, 160_000).selectExpr(
        "'1' AS order_id", "string(id) AS sku_id"
    )
    small_df = spark.createDataFrame(
        [("two", "159998"), ("two", "159999")], large_df.schema
    )
    ranked_df = baskets.rank_co_purchased_skus(
        large_df.union(small_df), places=2
    ).filter("sku_id = '159999'")
    expected = [(1, "159998", 2), (2, "100000", 1)]
    assert_same_rows(ranked_df.select("place", "other_sku_id", "together_ct"), expected)
