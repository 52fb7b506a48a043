"""Parsing and filtering of change data capture (CDC) events from the shop database."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.values import amount, epoch, whole_number
from shoptide.operators.latest import earliest_per_key
from shoptide.sources.envelope import (
    fault,
    may_contain_json_string,
    may_contain_text,
    quote_decimals,
    with_parsed_json,
)
from shoptide.sources.tables import read_table

SECONDS_DIGITS = 10
BOOTSTRAP_MARKERS = ("bootstrap-start", "bootstrap-complete")
ROW_CHANGE_TYPES = ("insert", "bootstrap-insert", "update", "delete")


def _parse(messages: DataFrame, json_text: Column | str, row_type: str) -> DataFrame:
    schema = f"`table` string, type string, ts string, data {row_type}, old {row_type}"
    ts = epoch("doc.ts", SECONDS_DIGITS)
    return with_parsed_json(messages, schema, json_text).select(
        *messages.columns,
        fault(F.expr("doc.table IS NULL OR doc.type IS NULL") | ts.isNull()),
        "doc.table",
        "doc.type",
        ts.alias("ts"),
        "doc.data",
        "doc.old",
    )


def get_valid_changes(messages: DataFrame) -> DataFrame:
    """Return the CDC events that have a ``table``, a change ``type`` and a ``ts`` in seconds.

    ``data`` maps column names to string values; ``old`` maps changed columns to previous values.
    """
    parsed = _parse(messages, quote_decimals(F.col("payload")), "map<string,string>")
    return parsed.filter("fault IS NULL").drop("fault")


def get_rejected_changes(messages: DataFrame) -> DataFrame:
    """Return invalid messages and bootstrap markers, with their fault or ``marker`` as ``reason``.

    Row data is validated but not extracted, which takes a third of the time of a full parse.
    """
    reason = F.coalesce("fault", F.when(is_bootstrap_marker(), "marker")).alias(
        "reason"
    )
    parsed = _parse(messages, "payload", "struct<id string>")
    return parsed.select("msg_id", reason, "payload").filter("reason IS NOT NULL")


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    return get_valid_changes(read_table(spark, folder, "topic_db"))


def prefilter_payloads(changes: DataFrame, predicate: Column) -> DataFrame:
    """Filter on the raw ``payload``, if present, to avoid parsing messages that cannot match."""
    return changes.filter(predicate) if "payload" in changes.columns else changes


def filter_by_table(changes: DataFrame, *tables: str) -> DataFrame:
    return prefilter_payloads(changes, may_contain_json_string(*tables)).filter(
        F.col("table").isin(list(tables))
    )


def filter_by_change_type(changes: DataFrame, change_type: str) -> DataFrame:
    return prefilter_payloads(changes, may_contain_json_string(change_type)).filter(
        F.col("type") == change_type
    )


def filter_inserts(changes: DataFrame, *tables: str) -> DataFrame:
    """Return inserts into ``tables``, excluding bootstrap inserts of existing rows."""
    return filter_by_change_type(filter_by_table(changes, *tables), "insert")


def filter_updates(changes: DataFrame, *tables: str) -> DataFrame:
    return filter_by_change_type(filter_by_table(changes, *tables), "update")


def filter_status_transitions(
    changes: DataFrame, table: str, column: str, status: str
) -> DataFrame:
    """Return the updates to ``table`` that change ``column`` to ``status``."""
    return prefilter_payloads(
        filter_updates(changes, table), may_contain_text(status)
    ).filter(is_transition_to(column, status))


def is_change(table: str, change_type: str) -> Column:
    return (F.col("table") == table) & (F.col("type") == change_type)


def is_bootstrap_marker() -> Column:
    """True for bootstrap start and completion markers, which contain no row data."""
    return F.col("type").isin(*BOOTSTRAP_MARKERS)


def is_transition_to(column: str, value: str) -> Column:
    """True where an update changed ``column`` to ``value``; ``old`` holds only changed columns."""
    return (field(column) == value) & F.col(f"old.{column}").isNotNull()


def is_order_transition_to(status: str) -> Column:
    return is_change("order_info", "update") & is_transition_to("order_status", status)


def field(name: str) -> Column:
    """Return a column of the changed row as a string, or null if it is missing."""
    return F.col(f"data.{name}")


def fields(*names: str) -> list[Column]:
    return [F.expr(f"data.{name} AS {name}") for name in names]


def amount_field(name: str) -> Column:
    return amount(field(name)).alias(name)


def quantity_field(name: str) -> Column:
    return whole_number(field(name)).alias(name)


def get_earliest_change_per_id(changes: DataFrame, *columns: Column) -> DataFrame:
    """Deduplicate changes by row ``id``, keeping ``columns`` from the earliest change."""
    keyed = changes.select(*fields("id"), "ts", "msg_id", *columns).filter(
        "id IS NOT NULL"
    )
    return earliest_per_key(keyed, ["id"], ["ts", "msg_id"])
