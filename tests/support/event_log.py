"""Helpers for collecting job input metrics from the Spark event log."""

import io
import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

_EVENT_LOG_OPTIONS = {
    "rolling.enabled": "false",
    "compress": "true",
    "compression.codec": "zstd",
}


@contextmanager
def rows_read_by_job_group(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter of rows read per job group, populated when the context exits.

    The event log is written to ``folder``, which must not already exist.
    """
    folder.mkdir()
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    conf = spark_context.getConf()
    for option, value in _EVENT_LOG_OPTIONS.items():
        conf.set(f"spark.eventLog.{option}", value)
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    spark_context.addSparkListener(listener)
    rows_read, group_by_stage = Counter(), {}
    try:
        yield rows_read
    finally:
        spark_context.listenerBus().waitUntilEmpty(120_000)
        spark_context.removeSparkListener(listener)
        listener.stop()

    with io.TextIOWrapper(
        pa.input_stream(folder / "events.zstd", "zstd"), "utf-8"
    ) as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                job_group = event["Properties"].get("spark.jobGroup.id")
                group_by_stage[event["Stage Info"]["Stage ID"]] = job_group
            elif metrics := event.get("Task Metrics"):
                rows_read[group_by_stage.get(event["Stage ID"])] += metrics[
                    "Input Metrics"
                ]["Records Read"]
