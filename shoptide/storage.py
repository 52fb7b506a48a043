"""Shared storage: atomic directory publishing and scratch space that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

MAX_CONCURRENT_TABLES = 8

T = TypeVar("T")

_scratch_owner: ContextVar[ExitStack | None] = ContextVar("scratch_owner", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is on the local file system, including mounted network shares."""
    fs, _ = _resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def full_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, with the scheme and authority Spark would use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, folder = _resolve_hadoop_path(spark, path)
    fs.mkdirs(folder)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names directly under ``path``, or an empty list if it does not exist."""
    fs, folder = _resolve_hadoop_path(spark, path)
    if not fs.exists(folder):
        return []
    # Fetch the listing from the JVM as one string to avoid a Py4J call per entry.
    children = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(folder)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(children).mkString("\n")
    return [child.rpartition("/")[2] for child in listing.splitlines()]


def publish(
    spark: SparkSession, writer: DataFrameWriter, parent: str, name: str
) -> Callable[[], None] | None:
    """Atomically write the directory ``parent/name``.

    Rows are written to a hidden staging directory, which is then renamed. If an earlier attempt
    already published the target, it is kept and the staged data is discarded. The write always
    runs, because a stateful stream only commits its state when its batch is consumed.

    Returns a rollback function that deletes the target if this call created it, otherwise ``None``.
    """
    staging_path = f"{parent}/_draft-{uuid.uuid4().hex}"
    writer.save(staging_path)
    fs, staging_dir = _resolve_hadoop_path(spark, staging_path)
    _, target_dir = _resolve_hadoop_path(spark, f"{parent}/{name}")
    if fs.exists(target_dir):
        fs.delete(staging_dir, True)
        return None
    if not fs.rename(staging_dir, target_dir):
        raise OSError(f"could not publish {staging_path} as {name}")
    return lambda: fs.delete(target_dir, True)


def for_each_table(
    spark: SparkSession, func: Callable[[T], None], tables: Iterable[T]
) -> None:
    """Run ``func`` on each table concurrently, so that small Spark jobs do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_TABLES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), table)
            for table in tables
        ]
    for future in futures:
        future.result()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptide-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/shoptide/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield the path of a new scratch directory and delete it on exit."""
    path = scratch_folder(spark, label)
    try:
        yield path
    finally:
        fs, folder = _resolve_hadoop_path(spark, path)
        fs.delete(folder, True)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the scratch tables that :func:`materialize` wrote inside the block."""
    with ExitStack() as stack:
        stack.callback(_scratch_owner.reset, _scratch_owner.set(stack))
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table to truncate lineage; later scans can prune columns."""
    spark = rows.sparkSession
    stack = _scratch_owner.get()
    if stack:
        return write_and_read(rows, stack.enter_context(temporary_folder(spark, label)))
    return write_and_read(rows, scratch_folder(spark, label))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist it on exit; lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
