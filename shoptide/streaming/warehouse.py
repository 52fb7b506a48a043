"""Input, output and checkpoint locations for streaming jobs, and helpers to run them."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from threading import Lock
from typing import TypeVar
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptide.session import JOB_SETTINGS, default_settings
from shoptide.sources import jdbc, kafka, tables
from shoptide.sources.changes import get_valid_changes
from shoptide.storage import (
    list_child_names,
    is_mounted,
    make_folder,
    scratch_folder,
    temporary_scratch,
)
from shoptide.streaming.progress import await_all
from shoptide.streaming.tables import FileLog, SummaryTable, Table

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# Keyed state grows with the data, so store it in RocksDB unless the session sets another provider.
STATE_SETTINGS = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# On a mounted file system, Spark's default checkpoint manager spawns several processes per rename.
MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}
# A query copies the session config on startup, so the config must not change until it has started.
_QUERY_START_LOCK = Lock()

# Default micro-batch size per topic and cluster core, used unless the warehouse sets a limit.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024
BATCH_MESSAGES_PER_CORE = 1_000_000

AnyTable = TypeVar("AnyTable", bound=Table)


@dataclass(frozen=True)
class Warehouse:
    """Storage locations, trigger settings and rate limits shared by a set of jobs.

    Attributes:
        input: Directory containing the topic tables, or ``kafka://host:port``.
        output: Root output directory, with one subdirectory per layer.
        checkpoint: Directory for offsets and state. Restarting with the same one resumes a job.
        lookups: Directory or JDBC URL of the dictionary and dimensions. Defaults to ``input``.
        live: Whether lateness limits and timeouts apply. Replay mode neither drops late data nor
            delays output: after each batch, the outputs reflect all messages processed so far.
        trigger_interval: Processing-time trigger interval for long-running jobs. If unset, a job
            processes the data available at startup and then stops.
        max_files_per_batch: Maximum number of files per micro-batch, processed oldest first.
            Overrides ``BATCH_BYTES_PER_CORE``.
        max_messages_per_batch: Kafka messages per batch. Overrides ``BATCH_MESSAGES_PER_CORE``.
        topic_paths: Per-topic directories or glob patterns to stream from instead of ``input``.
    """

    spark: SparkSession
    input: str
    output: str
    checkpoint: str
    lookups: str | None = None
    live: bool = False
    trigger_interval: str | None = None
    max_files_per_batch: int | None = None
    max_messages_per_batch: int | None = None
    topic_paths: Mapping[str, str] = field(default_factory=dict)

    @property
    def _is_kafka(self) -> bool:
        return self.input.startswith(kafka.SCHEME)

    def _file_ration(self) -> dict[str, int]:
        if self.max_files_per_batch:
            return {"maxFilesPerTrigger": self.max_files_per_batch}
        cores = self.spark.sparkContext.defaultParallelism
        return {"maxBytesPerTrigger": cores * BATCH_BYTES_PER_CORE}

    def _kafka_records(self, name: str) -> DataFrame:
        cores = self.spark.sparkContext.defaultParallelism
        max_messages = self.max_messages_per_batch or cores * BATCH_MESSAGES_PER_CORE
        return kafka.stream_records(self.spark, self.input, name, max_messages)

    def _files(self, name: str, schema: str = tables.MESSAGE_SCHEMA) -> DataFrame:
        path = self.topic_paths.get(name) or tables.table_glob(self.input, name)
        return tables.stream_files(self.spark, path, schema, self._file_ration())

    def topic(self, name: str) -> DataFrame:
        """Read a raw topic as a stream of messages."""
        return (
            kafka.to_messages(self._kafka_records(name))
            if self._is_kafka
            else self._files(name)
        )

    def partitioned_topic(self, name: str) -> DataFrame:
        """Stream messages with their partition and offset, but no global ordering yet."""
        if self._is_kafka:
            return kafka.to_partitioned_messages(self._kafka_records(name))
        return self._files(name, kafka.PARTITIONED_MESSAGE_SCHEMA)

    def topic_so_far(self, name: str) -> DataFrame:
        """Read a batch snapshot of the messages currently in a raw topic."""
        read = kafka.read_topic if self._is_kafka else tables.read_table
        return read(self.spark, self.input, name)

    def changes(self) -> DataFrame:
        """Return the stream of valid change data capture (CDC) events."""
        return get_valid_changes(self.topic("topic_db"))

    def feed_lines(self) -> DataFrame:
        """Stream ``(feed, line)`` rows. In Kafka, the message key is the feed name."""
        if self._is_kafka:
            return self.topic("feed_lines").selectExpr(
                "msg_key AS feed", "payload AS line"
            )
        return tables.stream_feed_lines(self.spark, self.input, self._file_ration())

    def lookup(self, name: str) -> DataFrame:
        """Read the code dictionary or a stored dimension table."""
        location = self.lookups or self.input
        if location.startswith(jdbc.SCHEME):
            return jdbc.read_lookup(self.spark, location, name)
        return tables.read_table(self.spark, location, name)

    def layer(
        self, kind: type[AnyTable], name: str, schema: str, **table_options
    ) -> AnyTable:
        """Return the output layer ``name`` as a table of type ``kind``."""
        return kind(self.spark, f"{self.output}/{name}", schema, **table_options)

    def json_log(self, name: str, schema: str) -> FileLog:
        return self.layer(FileLog, name, schema, file_format="json")

    def summary(
        self, name: str, columns: str, keys: Sequence[str] = ()
    ) -> SummaryTable:
        """Return a summary table of window bounds and ``columns``, keyed by window and ``keys``."""
        schema = f"stt string, edt string, {columns}"
        return self.layer(SummaryTable, name, schema, keys=("stt", "edt", *keys))

    def state(self, job_name: str, name: str) -> str:
        """Return the path of a subdirectory in the job's checkpoint directory."""
        return f"{self.checkpoint}/{job_name}/{name}"

    def limit(self, lateness: int | None) -> int | None:
        """Return the allowed lateness in seconds: ``lateness`` in live mode, otherwise None."""
        return lateness if self.live else None

    def append(self, job_name: str, df: DataFrame, log: FileLog) -> StreamingQuery:
        """Start a job that appends a stream to a log."""
        writer = df.writeStream.format(log.file_format).option("path", log.path)
        return self._start(job_name, writer.partitionBy(list(log.partition_by)))

    def each_batch(
        self,
        job_name: str,
        df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a job that calls ``batch_handler`` with each micro-batch and its batch ID.

        Scratch tables written during a batch are deleted when it ends.
        """
        scoped_handler = temporary_scratch()(batch_handler)
        return self._start(
            job_name, df.writeStream.outputMode(mode).foreachBatch(scoped_handler)
        )

    def fixed(self, job_name: str, name: str, value: int) -> int:
        """Persist a state layout parameter on the job's first run and return the stored value."""
        folder = self.state(job_name, name)
        if not list_child_names(self.spark, folder):
            make_folder(self.spark, f"{folder}/{value}")
        return int(list_child_names(self.spark, folder)[0])

    def _start(self, job_name: str, writer: DataStreamWriter) -> StreamingQuery:
        # Names must be unique in a session, which may run the same job for several warehouses.
        writer = writer.queryName(f"{job_name}@{crc32(self.checkpoint.encode()):08x}")
        writer = writer.option("checkpointLocation", self.state(job_name, "stream"))
        if self.trigger_interval:
            writer = writer.trigger(processingTime=self.trigger_interval)
        else:
            writer = writer.trigger(availableNow=True)
        settings = (
            MOUNTED_CHECKPOINT_SETTINGS
            if is_mounted(self.spark, self.checkpoint)
            else {}
        )
        with _QUERY_START_LOCK:
            if not self.spark.conf.get(_STATE_PROVIDER, None):
                settings = settings | STATE_SETTINGS
            with default_settings(self.spark, settings):
                return writer.start()


Job = Callable[[Warehouse], StreamingQuery]
# One job, or several that do not read each other's output.
Stage = Job | Sequence[Job]


def get_stage_jobs(stage: Stage) -> Sequence[Job]:
    return [stage] if callable(stage) else stage


def run_concurrently(warehouse: Warehouse, jobs: Sequence[Job]) -> None:
    """Run jobs concurrently until all terminate. If one fails, stop the others."""
    queries: list[StreamingQuery] = []
    with default_settings(warehouse.spark, JOB_SETTINGS):
        try:
            for job in jobs:
                queries.append(job(warehouse))
            await_all(queries)
        finally:
            for query in queries:
                query.stop()


def catch_up(warehouse: Warehouse, *stages: Stage) -> Warehouse:
    """Run the stages sequentially, each until it has processed all available input."""
    for stage in stages:
        run_concurrently(warehouse, get_stage_jobs(stage))
    return warehouse


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create an empty warehouse in the cluster's shared scratch space."""
    root = scratch_folder(spark, "warehouse")
    return Warehouse(spark, data_dir, f"{root}/output", f"{root}/checkpoint")


def replay(spark: SparkSession, data_dir: str, *stages: Stage) -> Warehouse:
    """Stream the full tables in ``data_dir`` through the stages into a scratch warehouse."""
    return catch_up(create_scratch_warehouse(spark, data_dir), *stages)
