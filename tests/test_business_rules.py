"""Boundary tests for business rules, using synthetic messages and hand-computed results."""

from dataclasses import replace
from decimal import Decimal
from functools import partial

import pytest

from shoptide.operators.joins import union_by_name
from shoptide.plans.reports import conversion
from shoptide.plans.search.outcomes import search_conversion
from shoptide.plans.trade import carts, orders, refunds, sales, stock
from shoptide.plans.trade.order_join import (
    order_events,
    build_order_join_inputs,
    build_wide_rows,
)
from shoptide.plans.traffic import (
    bounces,
    log_split,
    new_visitors,
    unique_visitors,
    windows,
)
from shoptide.sources.app_log import read_views
from shoptide.sources.changes import read_changes
from shoptide.streaming.warehouse import catch_up
from tests.support.compare import assert_same_rows
from tests.support.topics import (
    DAY,
    DAY_MS,
    T0,
    Inbox,
    delete,
    insert,
    record,
    search,
    update,
    view,
)


@pytest.fixture
def views(spark, inbox):
    def send(*payloads):
        inbox.send("topic_log", *payloads)
        return read_views(spark, inbox.path, "common", "page", "displays")

    return send


@pytest.fixture
def changes(spark, inbox):
    def send(*payloads):
        inbox.send("topic_db", *payloads)
        return read_changes(spark, inbox.path)

    return send


@pytest.fixture
def dictionary(warehouse, inbox):
    inbox.store("base_dic", ("1", "known"))
    return warehouse.lookup("base_dic")


def test_device_is_flagged_new_on_at_most_one_day(spark, inbox):
    events = [
        ("new", 0, "1"),
        ("new", DAY_MS - 1, "1"),
        ("new", DAY_MS, "1"),
        ("new", -1, "1"),
    ]
    events += [("known", 0, "0"), ("known", 1, "1"), ("silent", 0, None)]
    inbox.send(
        "topic_log", *[view(mid, millis, is_new=flag) for mid, millis, flag in events]
    )
    repaired = new_visitors.read_repaired_views(spark, inbox.path).orderBy("msg_id")
    assert [row.common.is_new for row in repaired.collect()] == [
        "1",
        "1",
        "0",
        "0",
        "0",
        "0",
        None,
    ]


def test_seeded_log_split_recognizes_devices_older_than_topic(
    warehouse, inbox, tmp_path
):
    archive = Inbox(tmp_path / "archive")
    archive.send("topic_log", view("old", -DAY_MS, is_new="1"))
    new_visitors.rebuild_device_visits(replace(warehouse, input=archive.path))
    inbox.send("topic_log", view("old", 0, is_new="1"), view("new", 0, is_new="1"))
    catch_up(
        warehouse, partial(log_split.start_log_split, outputs=["page"], seeded=True)
    )
    flags = log_split.page_log(warehouse).read().select("common.mid", "common.is_new")
    assert_same_rows(flags, [("old", "0"), ("new", "1")])


def test_log_split_writes_json_with_only_each_outputs_fields(spark, warehouse, inbox):
    arrays = {"actions": [{"action_id": "a", "ts": 1}], "displays": [{"pos_id": 1}]}
    extras = {**arrays, "err": {"msg": "an error made up for the test"}}
    launch = record("m", 0, start={"entry": "icon"}, **extras)
    inbox.send(
        "topic_log",
        launch,
        record("m", 0, page={"page_id": "home"}, **extras),
        "not JSON",
    )
    catch_up(warehouse, log_split.start_log_split)
    columns_by_log = {
        name: set(
            spark.read.json(
                f"{warehouse.output}/dwd_traffic_{name}_log/batch=0"
            ).columns
        )
        for name in (*log_split.OUTPUTS, "dirty")
    }
    context = {"msg_id", "common", "page", "ts"}
    assert columns_by_log == {
        "page": context,
        "start": {"msg_id", "common", "start", "ts", *arrays},
        "action": context | {"pos", "action_id"},
        "display": context | {"pos", "pos_id"},
        "error": {"msg_id", "msg"},
        "dirty": {"msg_id", "fault", "payload"},
    }


def test_session_bounces_unless_continued_within_15_seconds(views):
    next_views = {
        "in time": (14_999, "home"),
        "exactly": (15_000, "home"),
        "restart": (5, None),
    }
    pages = views(
        *[
            view(mid, millis, "second", last)
            for mid, (millis, last) in next_views.items()
        ],
        *[view(mid, 0, "first") for mid in (*next_views, "nothing")],
    )
    session_starts = bounces.get_session_starts(pages).filter("page.page_id = 'first'")
    outcomes = dict(session_starts.select("common.mid", "bounced").collect())
    assert outcomes == {
        "in time": False,
        "exactly": True,
        "restart": True,
        "nothing": True,
    }


def test_daily_unique_visit_is_first_session_start_by_arrival(views):
    pages = views(
        view("m", 1, "no start", last=""),
        view("m", 9, "first"),
        view("m", 2, "earlier"),
        view("m", DAY_MS, "next day"),
    )
    visits = unique_visitors.get_unique_visits(pages)
    assert_same_rows(visits.select("page.page_id"), [("first",), ("next day",)])


def test_user_inactivity_is_measured_from_start_of_last_login_day(views):
    first_logins = [view("m", DAY_MS - 1, uid=uid) for uid in ("exactly", "over")]
    relogins = [
        view("m", 7 * DAY_MS, uid="exactly"),
        view("m", 7 * DAY_MS + 1, uid="over"),
    ]
    counts = windows.LOGGED_IN_USERS.count(
        windows.extract_logins(views(*first_logins, *relogins))
    )
    assert_same_rows(counts.select("back_ct", "uu_ct"), [(0, 2), (1, 2)])


def test_only_quantity_increases_count_as_cart_additions(changes, dictionary):
    updates = [
        update("cart_info", 0, {"sku_num": 3}, sku_num=n, source_type=1)
        for n in (2, 3, 5)
    ]
    inserts = [
        insert("cart_info", 0, sku_num=7, source_type=code) for code in (1, "unknown")
    ]
    unrelated_update = update(
        "cart_info", 0, {"is_checked": 0}, sku_num=9, source_type=1
    )
    additions = carts.cart_additions(
        changes(*updates, *inserts, unrelated_update), dictionary
    )
    assert_same_rows(
        additions.select("sku_num", "dic_name"), [(2, "known"), (7, "known")]
    )


def test_order_line_joins_each_order_change_within_905_seconds(changes, dictionary):
    changes_df = changes(
        insert(
            "order_detail",
            0,
            id=1,
            order_id=1,
            source_type=1,
            order_price=0.35,
            sku_num=3,
        ),
        insert("order_info", -905, id=1, order_status="placed"),
        update("order_info", 905, {}, id=1, order_status="in reach"),
        update("order_info", 906, {}, id=1, order_status="beyond"),
        insert("order_detail_activity", 905, order_detail_id=1, activity_id="in reach"),
        insert("order_detail_coupon", -906, order_detail_id=1, coupon_id="beyond"),
    )
    wide_df = build_wide_rows(
        build_order_join_inputs(order_events(changes_df), dictionary)
    )
    assert_same_rows(
        wide_df.select(
            "order_status", "activity_id", "coupon_id", "split_original_amount"
        ),
        [
            (status, "in reach", None, Decimal("1.05"))
            for status in ("placed", "in reach")
        ],
    )


def test_refund_request_join_interval_is_configurable(changes, dictionary):
    status_updates = [
        update("order_info", gap, {"order_status": "1002"}, id=1, order_status="1005")
        for gap in (-5, 5, 6)
    ]
    request = insert(
        "order_refund_info", 0, order_id=1, refund_type=1, refund_reason_type=1
    )
    changes_df = changes(request, *status_updates)
    assert refunds.refund_requests(changes_df, dictionary).count() == 2
    assert refunds.refund_requests(changes_df, dictionary, limit=6).count() == 3


def test_replaced_order_line_is_retracted_from_previous_window(
    warehouse, inbox, dictionary
):
    jobs = (orders.start_wide_orders, orders.start_placed_lines, sales.start_sku_window)
    line = partial(
        insert, "order_detail", id=1, order_id=1, source_type=1, sku_id="unlisted"
    )
    inbox.send(
        "topic_db",
        insert("order_info", 0, id=1, user_id=1),
        line(0, split_total_amount=5),
    )
    catch_up(warehouse, *jobs)
    inbox.send("topic_db", line(10, split_total_amount=7, sku_name="as ordered"))
    catch_up(warehouse, *jobs)
    totals = sales.sku_table(warehouse).read().select("stt", "sku_name", "order_amount")
    assert_same_rows(totals, [("2025-03-03 00:00:10", "as ordered", Decimal(7))])


def test_only_next_page_view_counts_as_display_click(views):
    def make_product_view(millis, sku):
        page = {
            "page_id": "good_detail",
            "last_page_id": "x",
            "item_type": "sku_id",
            "item": sku,
        }
        return record("m", millis, page=page)

    displays = [
        {"item_type": "sku_id", "item": sku, "pos_id": sku} for sku in ("a", "b")
    ]
    pages = views(
        record("m", 0, displays=displays),
        make_product_view(2, "b"),
        make_product_view(1, "a"),
    )
    clicks = conversion.compute_click_through(pages).select("pos_id", "click_ct")
    assert_same_rows(clicks, [("a", 1), ("b", 0)])


def test_cart_is_abandoned_unless_ordered_within_one_day(spark):
    gaps = {"at once": 0, "in a day": DAY, "too late": DAY + 1, "before": -1}
    additions = spark.createDataFrame(
        [(n, user, user, "sku", 0) for n, user in enumerate(gaps)],
        "msg_id long, user_id string, source_type string, sku_id string, ts long",
    )
    order_lines = spark.createDataFrame(
        [(9, user, "sku", gap) for user, gap in gaps.items()],
        "od_msg_id long, user_id string, sku_id string, od_ts long",
    )
    abandoned = conversion.compute_cart_abandonment(additions, order_lines).filter(
        "abandoned_ct = 1"
    )
    assert_same_rows(abandoned.select("source_type"), [("too late",), ("before",)])


def test_funnel_step_is_attributed_to_latest_search_in_session(spark, inbox):
    product = {
        "page_id": "good_detail",
        "last_page_id": "good_list",
        "item_type": "sku_id",
    }
    inbox.send(
        "topic_log",
        view("searcher", 5, "trade", "cart"),
        search("red Tea tea", 1),
        record("searcher", 2, page=product),
        search("tea", 3),
        record("searcher", 4, page=product, actions=[None, {"action_id": "cart_add"}]),
        search("cup", 6),
        view("another", 7, "trade", "cart"),
        view("searcher", 8, "trade"),
    )
    expected = [
        ("red", 1, 1, 0, 0, 0.0),
        ("tea", 2, 2, 1, 1, 0.5),
        ("cup", 1, 0, 0, 0, 0.0),
    ]
    assert_same_rows(search_conversion(spark, inbox.path).drop("dt"), expected)


def test_stock_drift_is_change_between_counts_not_explained_by_sales(spark, changes):
    levels = [
        (0, 50),
        (10, 1),
        (10, 44),
        (20, 100),
        (40, 7),
        (50, "n/a"),
        (60, 5),
        (70, 5),
    ]
    updates = [
        update("sku_stock", second, {}, sku_id="s", stock=n) for second, n in levels
    ]
    counts = stock.extract_stock_counts(
        changes(*updates, delete("sku_stock", 30, sku_id="s")), 0
    )
    lines = [("s", T0, 9), ("s", T0 + 1, 1), ("s", T0 + 10, 3), ("other", T0 + 5, 2)]
    lines_df = spark.createDataFrame(lines, "sku_id string, od_ts long, sku_num long")
    assert_same_rows(
        stock.compute_stock_drift(union_by_name(counts, stock.units_sold(lines_df))),
        [
            ("s", T0, T0 + 10, 50, 44, 4, -2),
            ("s", T0 + 10, T0 + 20, 44, 100, 0, 56),
            ("s", T0 + 60, T0 + 70, 5, 5, 0, 0),
        ],
    )
