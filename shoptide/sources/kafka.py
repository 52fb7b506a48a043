"""Kafka source for raw topics and sink for detail layers.

Requires Spark's Kafka connector (``spark-sql-kafka-0-10``) on the classpath.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEME = "kafka://"
MAX_PARTITIONS = 1 << 16
PARTITIONED_MESSAGE_SCHEMA = (
    "partition_no int, partition_offset bigint, msg_key string, arrived_at timestamp, "
    "payload string"
)


def to_partitioned_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to ``PARTITIONED_MESSAGE_SCHEMA``."""
    return records.select(
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("partition_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the topic table schema.

    ``msg_id`` is unique in the topic and increases within a partition. For ordering across
    partitions, ingest the topic with :mod:`shoptide.plans.quality.partitions` first.
    """
    return to_partitioned_messages(records).selectExpr(
        f"partition_offset * {MAX_PARTITIONS} + partition_no AS msg_id",
        "msg_key",
        "arrived_at",
        "payload",
    )


def to_kafka_records(
    df: DataFrame, keys: Sequence[str], delete_flag_col: str
) -> DataFrame:
    """Encode rows as JSON keys and values, or as tombstones where ``delete_flag_col`` is true."""
    value = F.to_json(F.struct(*df.drop(delete_flag_col).columns))
    key = F.to_json(F.struct(*keys)) if keys else F.lit(None).cast("string")
    return df.select(
        key.alias("key"), F.when(~F.col(delete_flag_col), value).alias("value")
    )


def _broker_options(location: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": location.removeprefix(SCHEME)}


def _subscription_options(location: str, topic: str) -> dict[str, str]:
    return {
        **_broker_options(location),
        "subscribe": topic,
        "startingOffsets": "earliest",
    }


def read_topic(spark: SparkSession, location: str, topic: str) -> DataFrame:
    """Read a whole topic as a batch. ``location`` is ``kafka://host:port[,host:port...]``."""
    return to_messages(
        spark.read.load(format="kafka", **_subscription_options(location, topic))
    )


def stream_records(
    spark: SparkSession, location: str, topic: str, max_messages_per_batch: int
) -> DataFrame:
    """Stream a topic's records from the earliest offsets, or resume from the job's checkpoint."""
    options = {
        **_subscription_options(location, topic),
        "maxOffsetsPerTrigger": max_messages_per_batch,
    }
    return spark.readStream.load(format="kafka", **options)


def send(records: DataFrame, location: str, topic: str) -> None:
    records.write.save(format="kafka", topic=topic, **_broker_options(location))
