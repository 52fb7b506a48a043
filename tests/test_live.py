"""Live-mode tests on synthetic messages: watermarks, timeouts, state eviction, crash recovery."""

import os
import time
import uuid
from dataclasses import replace
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from shoptide.plans.trade import (
    buyers,
    carts,
    line_versions,
    orders,
    sales,
)
from shoptide.plans.traffic import bounces, log_split, unique_visitors, windows
from shoptide.streaming import tables
from shoptide.streaming.warehouse import catch_up
from tests.support.compare import assert_same_rows
from tests.support.topics import (
    DAY,
    DAY_MS,
    T0,
    T0_MS,
    insert,
    format_shop_time,
    update,
    view,
)

pytestmark = pytest.mark.slow


@pytest.fixture
def deliver(live, inbox):
    """Return a function that sends messages and restarts the jobs to process them as one batch."""
    inbox.store("base_dic", ("2401", "search"))

    def run(topic, jobs, *payloads, **send_options):
        inbox.send(topic, *payloads, **send_options)
        catch_up(live, *jobs)

    return run


def test_window_accepts_late_rows_until_watermark_passes(live, deliver):
    send = partial(deliver, "topic_db", [sales.start_province_window])
    for seconds in (1, 11, 2, 12, 3):
        send(insert("order_info", seconds))
    counts = sales.province_table(live).read().select("stt", "order_count")
    assert_same_rows(counts, [(format_shop_time(0), 2), (format_shop_time(10), 2)])


def test_late_event_reassigns_user_window_only_within_allowed_lateness(live, deliver):
    send = partial(
        deliver, "topic_db", [carts.start_cart_additions, carts.start_cart_user_window]
    )

    def make_cart_insert(user, seconds):
        return insert("cart_info", seconds, user_id=user, source_type="2401")

    send(make_cart_insert("in time", 21), make_cart_insert("too late", 21))
    send(make_cart_insert("in time", 12), make_cart_insert("too late", 9))
    counts = carts.cart_user_table(live).read().drop("edt")
    assert_same_rows(counts, [(format_shop_time(10), 1), (format_shop_time(20), 1)])


def test_bounce_is_emitted_when_other_devices_advance_watermark(live, deliver):
    send = partial(
        deliver, "topic_log", [log_split.start_page_log, bounces.start_bounces]
    )
    send(view("silent", 0), view("stays", 0))
    send(view("stays", 14_999, last="home"), view("other", 16_999, last="home"))
    assert bounces.bounce_log(live).read().isEmpty()
    send(view("other", 17_000, last="home"))
    assert_same_rows(
        bounces.bounce_log(live).read().select("common.mid"), [("silent",)]
    )


def test_traffic_window_includes_delayed_bounces(live, deliver):
    detail_jobs = (unique_visitors.start_unique_visitors, bounces.start_bounces)
    jobs = [log_split.start_page_log, detail_jobs, windows.start_traffic_window]
    for millis in (0, 60_000, 120_000):
        deliver("topic_log", jobs, view(f"device {millis}", millis))
    totals = windows.traffic_table(live).read().select("stt", "uv_ct", "uj_ct")
    assert_same_rows(
        totals,
        [
            (format_shop_time(0), 1, 1),
            (format_shop_time(60), 1, 1),
            (format_shop_time(120), 1, 0),
        ],
    )


def test_visitor_state_expires_one_day_after_visit_date(live, deliver):
    jobs = [log_split.start_page_log, unique_visitors.start_unique_visitors]
    deliver("topic_log", jobs, view("a", 0), view("a", DAY_MS), view("a", 2 * DAY_MS))
    deliver(
        "topic_log",
        jobs,
        *[view(mid, day * DAY_MS + 1) for mid in "ab" for day in (0, 1)],
    )
    visits = unique_visitors.unique_visitor_log(live).read()
    expected = [("a", 0), ("a", DAY_MS), ("a", 2 * DAY_MS), ("b", DAY_MS + 1)]
    assert_same_rows(visits.select("common.mid", visits.ts - T0_MS), expected)


def test_hold_expires_without_new_version_of_order_line(live, deliver):
    jobs = [line_versions.start_join_changelog, line_versions.start_version_hold]
    deliver("topic_db", jobs, insert("order_detail", 0, id="held"))
    activity = insert(
        "order_detail_activity", 0, order_detail_id="held", activity_id="sale"
    )
    deliver("topic_db", jobs, activity, gap_ms=4999)
    assert line_versions.held_table(live).read().isEmpty()
    deliver("topic_db", jobs, insert("order_detail", 0, id="other"), gap_ms=1)
    emitted_df = (
        line_versions.held_table(live).read().select("id", "version_ct", "activity_id")
    )
    assert_same_rows(emitted_df, [("held", 2, "sale")])


def test_wide_orders_evicts_old_state_but_keeps_output_rows(live, deliver, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_FACTOR", 2)
    send = partial(deliver, "topic_db", [orders.start_wide_orders])

    def make_order(order_id, seconds):
        line = insert(
            "order_detail", seconds, id=order_id, order_id=order_id, source_type="2401"
        )
        return line, insert("order_info", seconds, id=order_id)

    def make_coupon(line_id, seconds):
        return insert(
            "order_detail_coupon", seconds, order_detail_id=line_id, coupon_id="c"
        )

    send(*make_order("old", 0), *make_order("new", 3 * DAY))
    send(make_coupon("old", 0), make_coupon("new", 3 * DAY))
    wide_rows = orders.wide_log(live).read().select("id", "coupon_id")
    assert_same_rows(wide_rows, [("old", None), ("new", "c")])
    history = tables.AppendTable(
        live.spark, live.state("wide_orders", "history"), "ts bigint"
    )
    assert_same_rows(history.read().distinct(), [(T0 + 3 * DAY,)])


def test_output_is_exactly_once_despite_crash_after_each_write(
    warehouse, inbox, monkeypatch
):
    publish, crashed_writes = tables.publish, set()

    def publish_then_crash(spark, writer, parent, name):
        publish(spark, writer, parent, name)
        if (parent, name) not in crashed_writes:
            crashed_writes.add((parent, name))
            raise OSError("a crash made up for the test")

    jobs = (log_split.start_page_log, unique_visitors.start_unique_visitors)
    jobs += (windows.start_key_page_window,)
    inbox.send("topic_log", view("a", 25_000, is_new="1"))
    catch_up(warehouse, *jobs)
    inbox.send(
        "topic_log",
        view("a", 0),
        view("a", DAY_MS, is_new="1"),
        view("b", 0, is_new="1"),
    )
    monkeypatch.setattr(tables, "publish", publish_then_crash)
    for crash_count in count():
        try:
            catch_up(warehouse, *jobs)
            break
        except StreamingQueryException as error:
            assert "made up for the test" in str(error)

    assert crash_count == len(crashed_writes) == 4
    visits = unique_visitors.unique_visitor_log(warehouse).read()
    flags = visits.select("common.mid", "common.is_new")
    assert_same_rows(flags, [("a", "1"), ("a", "0"), ("b", "1")])
    visitors = windows.key_page_table(warehouse).read().select("stt", "home_uv_ct")
    assert_same_rows(visitors, [(format_shop_time(0), 2), (format_shop_time(DAY), 1)])


def run_until_written(warehouse, jobs, table, after_start=lambda: None):
    streaming_warehouse = replace(warehouse, trigger_interval="100 milliseconds")
    queries = [job(streaming_warehouse) for job in jobs]
    deadline = time.monotonic() + 120
    try:
        after_start()
        while table.read().isEmpty() and time.monotonic() < deadline:
            for query in queries:
                query.awaitTermination(0.2)
    finally:
        for query in queries:
            query.stop()
    return table.read()


def test_streaming_jobs_can_start_before_upstream_layers_exist(live, inbox):
    jobs = (windows.start_key_page_window, log_split.start_page_log)
    send = partial(inbox.send, "topic_log", view("a", 0))
    output_df = run_until_written(live, jobs, windows.key_page_table(live), send)
    assert_same_rows(output_df, [(format_shop_time(0), format_shop_time(10), 1, 0)])


def test_hold_expires_on_idle_topic(live, deliver):
    deliver(
        "topic_db",
        [line_versions.start_join_changelog],
        insert("order_detail", 0, id="last"),
    )
    job = partial(line_versions.start_version_hold, hold_ms=1500)
    assert line_versions.held_table(catch_up(live, job)).read().isEmpty()
    emitted_df = run_until_written(live, [job], line_versions.held_table(live))
    assert_same_rows(emitted_df.select("id", "hold_no", "version_ct"), [("last", 1, 1)])


def test_updated_order_line_counts_once_whether_window_is_open_or_closed(live, deliver):
    summary_jobs = (sales.start_sku_window, buyers.start_order_user_window)
    jobs = [orders.start_wide_orders, orders.start_placed_lines, summary_jobs]
    send = partial(deliver, "topic_db", jobs)

    def make_line(line_id, seconds, amount):
        ids = {"id": line_id, "order_id": line_id, "sku_id": line_id}
        return insert(
            "order_detail",
            seconds,
            **ids,
            split_total_amount=amount,
            source_type="2401",
        )

    headers = [
        insert("order_info", 0, id=name, user_id=name) for name in ("closed", "open")
    ]
    send(*headers, make_line("closed", 0, "5.00"), make_line("open", 20, "1.00"))
    send(make_line("closed", 21, "7.00"), make_line("open", 31, "2.00"))
    sku_sales = sales.sku_table(live).read().select("stt", "sku_id", "order_amount")
    assert_same_rows(
        sku_sales,
        [(format_shop_time(0), "closed", 5), (format_shop_time(30), "open", 2)],
    )
    users = buyers.order_user_table(live).read().drop("edt")
    assert_same_rows(users, [(format_shop_time(0), 1, 1), (format_shop_time(30), 1, 1)])
