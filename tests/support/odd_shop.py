"""Random generator for a small e-commerce dataset dominated by edge cases.

All data is synthetic, including the malformed messages. IDs are drawn from small pools to force
duplicates and collisions, and timestamps cluster around the jobs' time boundaries. Batches arrive
out of event-time order, so each one invalidates results from earlier batches.
"""

import json
import re
from random import Random

from tests.support.topics import (
    DAY,
    T0,
    Inbox,
    make_rule_insert,
    make_rule_delete,
    format_shop_time,
)

MALFORMED_PAYLOADS = (
    None,
    "",
    "  ",
    "null",
    "[]",
    '[{"ts": 1}]',
    "7",
    "plain text",
    '{"common": {"mi',
    "{}",
)
DAY_OFFSETS = (0, 0, 0, 1, 1, 2, 7, 8, 9, 17)
SECOND_OFFSETS = (0, 0, 1, 2, 3, 5, 6, 9, 10, 15, 16, 905, 906, 1811, DAY - 1)
# Angle brackets mark numbers that are unquoted after JSON serialization, preserving trailing zeros.
AMOUNTS = (
    "<10.50>",
    "<0.005>",
    "<99999999999999.99>",
    "<-3.10>",
    7,
    "12.3",
    "n/a",
    "",
    None,
)
QUANTITIES = (1, 2, "3", 0, 2**31 - 1, 2**31, "<1.0>", "n/a", None)
PHRASES = (
    "Red PHONE red",
    "手机壳 x1",
    "小米手机壳套",
    "K9 é-壳",
    "",
    " ,",
    "米",
    None,
)
TEXTS = ("a", "A", "", 'say ":1.50,\n\\', "手机 Case", "😀", None)
CODES = ("2401", "2401", "2401", "2402", "1201", "9999", None)
STATUSES = (
    "1001",
    "1002",
    "1003",
    "1003",
    "1004",
    "1005",
    "1005",
    "1006",
    "1006",
    None,
)

RULES = (
    (
        make_rule_insert("sku_info", "dim_sku", "id,price,,sku_name,price,absent"),
        make_rule_insert(
            "base_trademark",
            "dim_tm",
            "id,tm_name, tm_name,ID,batch,merged",
            sink_extend="S=4",
        ),
        make_rule_insert("user_info", None, "id"),
        make_rule_insert(
            "favor_info", "../odd/Sink", "user_id,sku_id", sink_pk="sku_id"
        ),
        '{"op": "c", "after": {"source_ta',
    ),
    (
        make_rule_delete("favor_info"),
        make_rule_insert("comment_info", "dim_tm", "appraise"),
        make_rule_insert(None, "x", "x"),
    ),
    (
        make_rule_insert("favor_info", "", "id"),
        make_rule_insert("sku_info", "dim_sku", "id,price,tm_id"),
        None,
    ),
)


class RandomMessageProducer:
    """Sends random messages to an ``Inbox``. Output is deterministic for a given seed."""

    def __init__(self, inbox: Inbox, seed: int):
        self.inbox = inbox
        self._random = Random(seed)
        inbox.store(
            "base_dic",
            ("2401", "ad"),
            ("2402", None),
            ("1201", "good"),
            ("1002", "paid"),
        )
        inbox.store(
            "dim_sku_info",
            ("1", "1", "10.50", "Red 手机", None, None, "1", "1", "1"),
            ("2", "9", "n/a", None, None, None, "2", "2", "1"),
            ("3", None, None, "Case", None, None, None, "9", "0"),
        )
        inbox.store("dim_spu_info", ("1", "phones"))
        inbox.store(
            "dim_base_trademark", ("1", "小米"), ("2", None), ("3", "米"), ("4", "壳x")
        )
        inbox.store("dim_base_category3", ("1", "手机壳", "1"), ("2", "手机", "2"))
        inbox.store("dim_base_category2", ("1", "壳套", "1"), ("2", None, "9"))
        inbox.store("dim_base_category1", ("1", "手机"))
        inbox.store("dim_base_province", ("1", "North"), ("2", None))

    def deliver(self, batch_size: int) -> None:
        """Write about ``batch_size`` log events, plus proportional CDC, feed and stock batches."""
        self.inbox.send(
            "topic_log", *self._with_faults([self._record() for _ in range(batch_size)])
        )
        changes = [self._change() for _ in range(2 * batch_size)]
        changes += [self._order_step() for _ in range(batch_size // 2)]
        changes += [self._refund_step() for _ in range(batch_size // 5)]
        changes += [self._stock_count() for _ in range(batch_size // 40)]
        self.inbox.send("topic_db", *self._with_faults(changes), gap_ms=250)
        self.inbox.send_lines(*[self._line() for _ in range(batch_size // 5)])
        stock_counts = [self._stock_count() for _ in range(batch_size // 8)]
        self.inbox.send("topic_stock", *self._with_faults(stock_counts))

    def _any(self, *options):
        return self._random.choice(options)

    def _id(self, max_id: int):
        return self._any(*range(1, max_id + 1), "1", "01", "", None)

    def _with_faults(self, messages: list[dict]) -> list[str | None]:
        payloads = [
            json.dumps(message, ensure_ascii=self._any(True, False))
            for message in messages
        ]
        payloads = [re.sub(r'"<([-.\d]+)>"', r"\1", payload) for payload in payloads]
        payloads += [
            *MALFORMED_PAYLOADS,
            *self._random.sample(payloads, len(payloads) // 10),
        ]
        self._random.shuffle(payloads)
        return payloads

    def _time(self, timestamp: int):
        return self._any(
            *[timestamp] * 30, str(timestamp), None, -timestamp, timestamp * 1000
        )

    def _unknown_fields(self) -> dict:
        nested = {
            "is_new": "1",
            "a": {"b": {"c": {"d": self._any("<1.50>", [1], {}, '{"e":1}')}}},
        }
        return self._any(
            *[{}] * 6, {"deep": nested}, {"pos": 9, "_msg_id": "x", "msg_id": True}
        )

    def _item(self, **extra_fields) -> dict:
        extra_fields |= self._unknown_fields()
        return {
            "item": self._id(3),
            "item_type": self._any("sku_id", "sku_id", None),
            **extra_fields,
        }

    def _page(self) -> dict:
        if self._any(True, False, False, False):
            item_fields = {
                "item": self._any(*PHRASES),
                "item_type": "keyword",
                "last_page_id": "search",
            }
        else:
            item_fields = self._item(
                last_page_id=self._any(None, None, "", "login", "home")
            )
        page_id = self._any("home", "good_detail", "good_detail", "Home", None)
        return {
            **item_fields,
            "page_id": page_id,
            "during_time": self._any(*QUANTITIES),
        }

    def _record(self) -> dict:
        millis = (
            T0 + self._any(*DAY_OFFSETS) * DAY + self._any(*SECOND_OFFSETS)
        ) * 1000 + self._any(0, 0, 1, -1)
        common = {
            "mid": self._any(
                "hot", "hot", "hot", "1", "", None, f"m{self._random.randrange(40)}"
            ),
            "uid": self._any(self._id(3), self._id(60), None),
            "is_new": self._any("1", "1", "0", 1, "x", None),
            "ch": self._any("web", "Web", None),
            "vc": self._any("v1", "<2.10>", "<2.1>", None),
            **self._unknown_fields(),
        }
        actions = [
            self._item(
                action_id=self._any("cart_add", "favor_add"),
                ts=self._any(millis + 1, "x"),
            )
            for _ in range(self._any(0, 1, 2))
        ]
        optional_fields = {
            "start": self._any(
                {"entry": "icon", "loading_time": "n/a"}, {}, *[None] * 12
            ),
            "page": self._any(*[self._page()] * 12, None),
            "actions": self._any(actions, None),
            "displays": self._any(
                [self._item(pos_id=self._id(2))] * 2, [], [None], None
            ),
            "err": self._any(
                {"error_code": 7, "msg": self._any(*TEXTS)}, {}, *[None] * 9
            ),
        }
        included_fields = {
            name: value
            for name, value in optional_fields.items()
            if value or self._any(True, False)
        }
        return {
            "common": common,
            **included_fields,
            **self._unknown_fields(),
            "ts": self._time(millis),
        }

    def _row(self, seconds: int) -> dict:
        """Generate a row with every table's columns, since jobs must not rely on a column being absent."""
        max_ids = {
            "user_id": 3,
            "sku_id": 4,
            "province_id": 3,
            "tm_id": 5,
            "coupon_id": 2,
        }
        max_ids |= {
            "activity_id": 2,
            "activity_rule_id": 2,
            "coupon_use_id": 2,
            "is_sale": 1,
        }
        max_ids |= dict.fromkeys(
            ("id", "order_id", "order_detail_id"), self._any(1, 40)
        )
        edge_case_time = self._any(
            "2025-02-30 00:00:00", "9999-01-01 00:00:00", "1900-01-01 00:00:05"
        )
        times = (
            format_shop_time(seconds),
            format_shop_time(seconds - 9),
            edge_case_time,
            "soon",
            None,
        )
        columns_by_pool = {
            AMOUNTS: "price cart_price order_price order_amount total_amount refund_amount "
            "split_total_amount split_activity_amount split_coupon_amount",
            QUANTITIES: "sku_num refund_num",
            TEXTS: "sku_name tm_name refund_reason_txt",
            CODES: "source_type payment_type refund_type refund_reason_type appraise",
            STATUSES: "order_status",
            ("1602", "1602", "1603"): "payment_status",
            ("1402", "1403", None): "coupon_status",
            ("0702", "1005"): "refund_status",
            times: "create_time operate_time used_time using_time callback_time",
        }
        row = {
            name: self._any(*pool)
            for pool, names in columns_by_pool.items()
            for name in names.split()
        }
        return row | {name: self._id(max_id) for name, max_id in max_ids.items()}

    def _change(self) -> dict:
        seconds = self._any(0, self._any(*DAY_OFFSETS)) * DAY + self._any(
            *SECOND_OFFSETS
        )
        table = self._any(
            *["order_info"] * 4,
            *["order_detail", "order_refund_info", "refund_payment", "cart_info"] * 2,
            *(
                "order_detail_activity",
                "order_detail_coupon",
                "payment_info",
                "coupon_use",
            ),
            *("favor_info", "comment_info", "user_info", "sku_info", "base_trademark"),
            self._any("", None, "../表", "long" * 100),
        )
        rare_type = self._any(
            "delete", "bootstrap-insert", "bootstrap-start", "INSERT", None
        )
        before = self._row(seconds)
        return {
            "table": table,
            "type": self._any(*["insert", "update"] * 3, rare_type),
            "ts": self._time(T0 + seconds),
            "data": self._any(*[self._row(seconds)] * 30, {}, None),
            "old": self._any(before, before, {"operate_time": None}, None),
        }

    def _order_step(self) -> dict:
        """Generate a CDC event for one of a few orders whose events are close enough in time to join."""
        order_id = self._random.randrange(100, 130)
        detail_id = self._any(order_id, order_id, order_id + 100, order_id + 1)
        seconds = DAY_OFFSETS[order_id % len(DAY_OFFSETS)] * DAY + self._any(
            *SECOND_OFFSETS
        )
        table, change_type, row_id = self._any(
            ("order_info", "insert", order_id),
            ("order_info", "update", order_id),
            ("payment_info", "update", None),
            *[("order_detail", "insert", detail_id)] * 2,
            (self._any("order_detail_activity", "order_detail_coupon"), "insert", None),
        )
        row = self._row(seconds) | {
            "id": row_id,
            "order_id": order_id,
            "order_detail_id": detail_id,
        }
        overrides = {
            "table": table,
            "type": change_type,
            "ts": T0 + seconds,
            "data": row,
        }
        return self._change() | overrides

    def _refund_step(self) -> dict:
        """Generate a refund-related CDC event for a fixed order.

        A refund payment needs three matching events, which fully random data would rarely produce.
        """
        change = self._change()
        return change | {
            "table": self._any("order_info", "order_refund_info", "refund_payment"),
            "type": self._any("update", "update", "insert"),
            "ts": T0 + self._any(0, 2, 3, 8),
            "data": self._row(0)
            | {"id": 99, "order_id": 99, "sku_id": self._any(1, 2, None)},
        }

    def _stock_count(self) -> dict:
        stock_row = {
            "sku_id": self._id(12),
            "stock": self._any(*QUANTITIES, 9, 2**31 - 2),
        }
        return self._change() | {"table": "sku_stock", "data": stock_row}

    def _line(self) -> tuple[str, str | None]:
        millis = self._any(
            0, 1, 2000, 2001, -2000, "+4001", 2**63 - 1, -(2**63), 2**63, " 5", "x"
        )
        prefix = f"{self._any('1', '1', '', ' 1', self._random.randrange(30))},{self._any('a', '')}"
        suffixes = (f",{millis}", f",{millis}", f",{millis},more", "")
        return self._any("name", "sex", "age"), self._any(
            *[prefix + suffix for suffix in suffixes], None
        )
