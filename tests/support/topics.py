"""Helpers for writing synthetic messages and lookup rows to an input directory."""

import json
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shoptide.sources.tables import LOOKUP_COLUMNS, TOPICS

SHOP_TIMEZONE = timezone(timedelta(hours=8))
MIDNIGHT = datetime(2025, 3, 3, tzinfo=SHOP_TIMEZONE)
T0 = int(MIDNIGHT.timestamp())
T0_MS = T0 * 1000
DAY = 86_400
DAY_MS = DAY * 1000

_MESSAGE_SCHEMA = pa.schema(
    {
        "msg_id": pa.int64(),
        "msg_key": pa.string(),
        "arrived_at": pa.timestamp("us", "UTC"),
        "payload": pa.string(),
    }
)


def format_shop_time(seconds: int) -> str:
    """Format the time ``seconds`` after ``MIDNIGHT`` as a timestamp in the shop's time zone."""
    return (MIDNIGHT + timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def record(mid: str, millis: int, common: Mapping | None = None, **parts) -> str:
    """Build a JSON log message with an event time ``millis`` after ``MIDNIGHT``."""
    return json.dumps(
        {"common": {"mid": mid, **(common or {})}, **parts, "ts": T0_MS + millis}
    )


def view(
    mid: str, millis: int, page: str = "home", last: str | None = None, **common
) -> str:
    return record(mid, millis, common, page={"page_id": page, "last_page_id": last})


def search(phrase: str, millis: int = 0) -> str:
    page = {"last_page_id": "search", "item_type": "keyword", "item": phrase}
    return record("searcher", millis, page=page)


def insert(table: str, seconds: int, **data) -> str:
    """Build a CDC insert message with an event time ``seconds`` after ``MIDNIGHT``."""
    return json.dumps(
        {"table": table, "type": "insert", "ts": T0 + seconds, "data": data}
    )


def update(table: str, seconds: int, old: Mapping, **data) -> str:
    change = {
        "table": table,
        "type": "update",
        "ts": T0 + seconds,
        "data": data,
        "old": old,
    }
    return json.dumps(change)


def delete(table: str, seconds: int, **data) -> str:
    return json.dumps(
        {"table": table, "type": "delete", "ts": T0 + seconds, "data": data}
    )


def make_rule_insert(
    source: str | None, sink: str | None, columns: str | None, **extra_fields
) -> str:
    after = {
        "source_table": source,
        "sink_table": sink,
        "sink_columns": columns,
        **extra_fields,
    }
    return json.dumps({"op": "c", "after": after})


def make_rule_delete(source: str) -> str:
    return json.dumps({"op": "d", "before": {"source_table": source}})


class Inbox:
    """An input directory where each batch is appended as a Parquet file. All tables start empty."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._sent = 0
        for topic in TOPICS:
            self.send(topic)
        self.send_lines()
        for table_name in LOOKUP_COLUMNS:
            self.store(table_name)

    def _land(
        self, table_name: str, rows: Iterable[Sequence], schema: pa.Schema
    ) -> None:
        folder = f"{self.path}/{table_name}.parquet"
        os.makedirs(folder, exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, f"{folder}/.landing")
        os.rename(
            f"{folder}/.landing", f"{folder}/{len(os.listdir(folder)):04d}.parquet"
        )

    def _land_texts(
        self, table_name: str, rows: Iterable[Sequence], columns: Sequence[str]
    ) -> None:
        self._land(table_name, rows, pa.schema(dict.fromkeys(columns, pa.string())))

    def send(self, topic: str, *payloads: str | None, gap_ms: int = 10) -> None:
        """Append messages with arrival times ``gap_ms`` apart, after all earlier messages on any topic."""
        rows = []
        for payload in payloads:
            self._sent += gap_ms
            rows.append(
                (
                    self._sent,
                    None,
                    MIDNIGHT + timedelta(milliseconds=self._sent),
                    payload,
                )
            )
        self._land(topic, rows, _MESSAGE_SCHEMA)

    def send_lines(self, *lines: tuple[str, str | None]) -> None:
        self._land_texts("feed_lines", lines, ("feed", "line"))

    def store(self, table_name: str, *rows: Sequence[str | None]) -> None:
        """Append rows to a lookup table, filling missing trailing columns with nulls."""
        self._land_texts(table_name, rows, LOOKUP_COLUMNS[table_name])
