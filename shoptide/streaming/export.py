"""Incremental export of warehouse layers to Kafka or a JDBC database.

Both sinks provide at-least-once delivery. Records are keyed, so duplicates are harmless in a
compacted topic or in a table that keeps the latest version of each key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptide.sources import jdbc, kafka
from shoptide.streaming.tables import TOMBSTONE_COLUMN, SummaryTable, Table
from shoptide.streaming.warehouse import Warehouse


def start_kafka_export(
    warehouse: Warehouse, table: Table, brokers: str
) -> StreamingQuery:
    """Stream a layer to the topic of the same name, sending retracted rows as tombstones."""

    def send_batch(batch_df: DataFrame, _batch_id: int) -> None:
        records = kafka.to_kafka_records(
            table.net_changes(batch_df), table.keys, TOMBSTONE_COLUMN
        )
        kafka.send(records, brokers, table.name)

    return warehouse.each_batch(
        f"kafka_export/{table.name}", table.stream(), send_batch
    )


def start_jdbc_export(
    warehouse: Warehouse, table: SummaryTable, url: str
) -> StreamingQuery:
    """Insert each summary row version and its write time ``ts`` into the table of the same name."""

    def insert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        jdbc.append_rows(
            table.net_changes(batch_df).drop(TOMBSTONE_COLUMN), url, table.name
        )

    return warehouse.each_batch(
        f"jdbc_export/{table.name}", table.stream(), insert_batch
    )


def start_export(warehouse: Warehouse, table: Table, target: str) -> StreamingQuery:
    """Export any layer to ``kafka://host:port``, or a summary to a JDBC URL."""
    if target.startswith(kafka.SCHEME):
        return start_kafka_export(warehouse, table, target)
    if target.startswith(jdbc.SCHEME) and isinstance(table, SummaryTable):
        return start_jdbc_export(warehouse, table, target)
    raise ValueError(
        "layers are exported to kafka://host:port, and summaries also to a JDBC URL"
    )
