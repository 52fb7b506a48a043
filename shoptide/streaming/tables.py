"""Tables that streaming jobs write and downstream jobs read as streams.

A job with a single append-only output uses Spark's file sink (:class:`FileLog`). That sink supports
neither updates nor multiple outputs, so other jobs write from ``foreachBatch``, where each
micro-batch publishes one regular ``batch=N`` folder. Writes are idempotent: a batch retried after
a failure skips the write if its folder already exists.
"""

import re
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoptide.operators.latest import latest_per_key
from shoptide.operators.scopes import Transform, everything, key_filter
from shoptide.storage import cached, list_child_names, make_folder, publish

BATCH_COLUMN = "batch"
SIGN_COLUMN = "_sign"
VERSION_COLUMN = "ts"
TOMBSTONE_COLUMN = "_is_gone"
EARLIEST_MS_COLUMN = "earliest_ms"

# Number of consecutive folders merged into one at each compaction level.
MERGE_FACTOR = 16
# A page is Parquet's smallest unit of reading, so tables used for lookups have small pages.
PARQUET_PAGE_ROW_LIMIT = 500

_BATCH_FOLDER_PATTERN = re.compile(r"batch=(-?\d+)|merged=(\d+)-(\d+)")


def sign_of(rows: DataFrame) -> Column:
    """Return each row's weight: its sign if it was streamed from a changelog table, else 1."""
    return F.col(SIGN_COLUMN) if SIGN_COLUMN in rows.columns else F.lit(1)


def _with_sign(rows: DataFrame, sign: int) -> DataFrame:
    return rows.withColumn(SIGN_COLUMN, F.lit(sign).cast("long"))


def _with_write_timestamp(rows: DataFrame) -> DataFrame:
    return rows.withColumn(VERSION_COLUMN, F.lit(time.time_ns() // 1_000_000))


def _with_long_fields(schema: StructType, names: Sequence[str]) -> StructType:
    return StructType([*schema, *[StructField(name, LongType()) for name in names]])


@dataclass
class Table(ABC):
    """The storage location and schema of a warehouse layer.

    Files are sorted by the lookup columns ``searched_by``, which default to the first key.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    file_format: str = "parquet"
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    searched_by: Sequence[str] = ()
    _removers: dict[str, Callable[[], None]] = field(
        default_factory=dict, init=False, repr=False
    )

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current rows."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Stream every entry as it is written."""

    def net_changes(self, entries: DataFrame) -> DataFrame:
        """Reduce a micro-batch of :meth:`stream` to net changes; ``_is_gone`` marks deletes."""
        return entries.drop(BATCH_COLUMN).withColumn(TOMBSTONE_COLUMN, F.lit(False))


class FileLog(Table):
    """An append-only table written by Spark's file sink."""

    def read(self) -> DataFrame:
        return self.spark.read.load(
            self.path, self.file_format, self.schema, mode="FAILFAST"
        )

    def stream(self) -> DataFrame:
        make_folder(self.spark, self.path)
        return self.spark.readStream.load(
            self.path, self.file_format, self.schema, mode="FAILFAST"
        )


class Folder(NamedTuple):
    """A published folder and the range of batches that it holds."""

    name: str
    first: int
    last: int

    @classmethod
    def named(cls, name: str) -> "Folder | None":
        match = _BATCH_FOLDER_PATTERN.fullmatch(name)
        return match and cls(name, int(match[1] or match[2]), int(match[1] or match[3]))


class AppendTable(Table):
    """An append-only table with one folder per batch.

    A ``merged=A-B`` folder, where present, holds batches A to B compacted into Parquet and is read
    instead of their individual folders.
    """

    bookkeeping: Sequence[str] = ()

    def exists(self, before: int | None = None) -> bool:
        """Return whether any batch was published, optionally only prior to batch ``before``."""
        return bool(self._folders(before))

    def next_batch_id(self) -> int:
        return max((folder.last + 1 for folder in self._folders()), default=0)

    def read(
        self, before: int | None = None, scope: Transform = everything
    ) -> DataFrame:
        """Return the current rows, or those prior to batch ``before``, filtered by ``scope``."""
        folders = self._folders(before)
        entries = scope(self._load(folders))
        return (self._resolve(entries) if len(folders) > 1 else entries).selectExpr(
            self._columns
        )

    def read_columns(self, *names: str) -> DataFrame:
        """Select columns of the current rows. Only they and the keys are read and shuffled."""
        required_fields = [
            column for column in self._row_schema if column.name in (*self.keys, *names)
        ]
        return replace(self, schema=StructType(required_fields)).read().select(*names)

    def batch(self, batch_id: int) -> DataFrame:
        """Return the entries written by one batch."""
        return self._load([Folder(f"{BATCH_COLUMN}={batch_id}", batch_id, batch_id)])

    def stream(self) -> DataFrame:
        """Stream the entries of each ``batch`` as it is published."""
        make_folder(self.spark, self.path)
        reader = self.spark.readStream.options(basePath=self.path, mode="FAILFAST")
        schema = _with_long_fields(self._entry_schema, [BATCH_COLUMN])
        return reader.load(f"{self.path}/{BATCH_COLUMN}=*", self.file_format, schema)

    def append(self, entries: DataFrame, batch_id: int) -> None:
        self._check_order(batch_id)
        if self.partition_by:
            # Write one file per partition, not per task and partition; Spark splits large ones.
            entries = entries.hint("rebalance", *self.partition_by)
        self._publish(entries, f"{BATCH_COLUMN}={batch_id}", self.file_format)

    def compact(self, batch_id: int, retain: Transform = everything) -> None:
        """Compact the blocks of folders that are complete as of ``batch_id``, applying ``retain``.

        Block size grows by ``MERGE_FACTOR`` at each level, so read amplification (folders opened)
        and write amplification (rewrites per row) stay logarithmic in the number of batches.
        """
        block_size = MERGE_FACTOR
        while block_size <= batch_id + 1:
            end = (batch_id + 1) // block_size * block_size
            block = [
                folder
                for folder in self._folders(end)
                if folder.first >= end - block_size
            ]
            if len(block) > 1:
                entries = retain(self._resolve(self._load(block)))
                entries = entries.hint("rebalance", *self.partition_by)
                self._publish(
                    entries, f"merged={end - block_size}-{end - 1}", "parquet"
                )
            block_size *= MERGE_FACTOR

    def free_superseded(self, before: int) -> None:
        """Delete the folders that are no longer needed to read the batches prior to ``before``.

        Intended for a job's internal state, which has no streaming readers. Only folders published
        by this instance are deleted.
        """
        active_names = {folder.name for folder in self._folders(before)}
        for folder in map(Folder.named, self._removers.keys() - active_names):
            if folder.last < before:
                self._removers.pop(folder.name)()

    def _check_order(self, batch_id: int) -> None:
        if self.next_batch_id() > batch_id + 1:
            raise RuntimeError(f"{self.path} is ahead of this job's checkpoint")

    def _resolve(self, entries: DataFrame) -> DataFrame:
        """Reconcile entries from multiple folders; subclasses drop the superseded ones."""
        return entries

    @cached_property
    def _row_schema(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    @property
    def _entry_schema(self) -> StructType:
        return _with_long_fields(self._row_schema, self.bookkeeping)

    @property
    def _columns(self) -> list[str]:
        return [f"`{name}`" for name in self._row_schema.names]

    def _folders(self, before: int | None = None) -> list[Folder]:
        """Return the fewest folders covering all batches, or all prior to ``before``, in order."""
        candidates = filter(
            None, map(Folder.named, list_child_names(self.spark, self.path))
        )
        selected: list[Folder] = []
        for folder in sorted(
            candidates, key=lambda f: (f.first, -f.last, BATCH_COLUMN in f.name)
        ):
            is_covered = selected and folder.first <= selected[-1].last
            if not is_covered and (before is None or folder.last < before):
                selected.append(folder)
        return selected

    def _load(self, folders: Sequence[Folder]) -> DataFrame:
        dfs = []
        for prefix, file_format in (
            ("merged", "parquet"),
            (BATCH_COLUMN, self.file_format),
        ):
            if paths := [
                f"{self.path}/{name}"
                for name, _, _ in folders
                if name.startswith(prefix)
            ]:
                reader = self.spark.read.options(basePath=self.path, mode="FAILFAST")
                dfs.append(
                    reader.load(paths, file_format, self._entry_schema).drop(prefix)
                )
        return reduce(DataFrame.unionByName, dfs) if dfs else self._no_entries()

    def _no_entries(self) -> DataFrame:
        null_cols = [
            F.lit(None).cast(column.dataType).alias(column.name)
            for column in self._entry_schema
        ]
        return self.spark.range(0, numPartitions=1).select(null_cols).limit(0)

    def _writer(self, entries: DataFrame, file_format: str) -> DataFrameWriter:
        entries = entries.selectExpr(*self._columns, *self.bookkeeping)
        sort_cols = self.searched_by or self.keys[:1]
        if not sort_cols or file_format != "parquet":
            return entries.write.format(file_format)
        writer = entries.sortWithinPartitions(
            *self.partition_by, *sort_cols
        ).write.format(file_format)
        return writer.option("parquet.page.row.count.limit", PARQUET_PAGE_ROW_LIMIT)

    def _publish(self, entries: DataFrame, folder: str, file_format: str) -> None:
        writer = self._writer(entries, file_format)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        if remove_folder := publish(self.spark, writer, self.path, folder):
            self._removers[folder] = remove_folder


class RecordLog(AppendTable):
    """A table of JSON records written verbatim from the ``record`` column, whatever their fields.

    The schema only determines which fields are returned on read.
    """

    def records(self) -> DataFrame:
        """Return the raw text of every ``record``."""
        paths = [f"{self.path}/{folder.name}" for folder in self._folders()]
        return (
            self.spark.read.schema("value string")
            .text(paths)
            .selectExpr("value AS record")
        )

    def _writer(self, entries: DataFrame, file_format: str) -> DataFrameWriter:
        return entries.select("record").write.format("text")


class SnapshotTable(AppendTable):
    """A table that is written in full each time; reads return the latest snapshot."""

    def rebuild(self, rows: DataFrame) -> DataFrame:
        """Publish a new snapshot outside of a stream and return the written copy."""
        self.append(rows, self.next_batch_id())
        return self.read()

    def _folders(self, before: int | None = None) -> list[Folder]:
        return super()._folders(before)[-1:]


class ChangelogTable(AppendTable):
    """A table of rows, unique by ``keys``, that later batches may update or retract.

    Each entry has a ``_sign``: 1 inserts a row and -1 retracts it. A job that streams the table
    therefore sees an update as both the old and the new row, and can correct its own aggregates.
    """

    bookkeeping = (SIGN_COLUMN,)

    def additions(self) -> DataFrame:
        """Stream only inserted rows, for readers that select the latest version themselves."""
        return (
            self.stream().filter(F.col(SIGN_COLUMN) > 0).drop(SIGN_COLUMN, BATCH_COLUMN)
        )

    def net_changes(self, entries: DataFrame) -> DataFrame:
        latest = latest_per_key(entries, self.keys, [BATCH_COLUMN, SIGN_COLUMN])
        return latest.select(
            *self._columns, (F.col(SIGN_COLUMN) < 0).alias(TOMBSTONE_COLUMN)
        )

    def create(self, rows: DataFrame | None = None) -> None:
        """Create the table if it does not exist, writing any initial ``rows`` as batch -1."""
        if not self.exists():
            self.append(
                self._no_entries() if rows is None else _with_sign(rows, 1), batch_id=-1
            )

    def replace(self, scope: Transform, rows: DataFrame, batch_id: int) -> None:
        """Replace the rows matching ``scope`` with ``rows``, writing only the differences."""
        prior_folders = self._folders(before=batch_id)
        self._revise(
            scope(self._load(prior_folders)) if prior_folders else None, rows, batch_id
        )

    def merge(self, rows: DataFrame, batch_id: int, combine: Transform) -> None:
        """Merge by key, using ``combine`` to reduce each key's existing and new rows to one."""
        if not self.exists(before=batch_id):
            self._revise(None, combine(rows), batch_id)
            return
        with cached(rows), cached(
            self.read(batch_id, key_filter(rows, self.keys))
        ) as existing:
            versions = rows.unionByName(existing, allowMissingColumns=True)
            self._revise(_with_sign(existing, 1), combine(versions), batch_id)

    def upsert(self, rows: DataFrame, batch_id: int, order: Sequence[str]) -> None:
        """Keep each key's latest row by ``order``, so a stale row never overwrites a newer one."""
        self.merge(
            rows, batch_id, lambda versions: latest_per_key(versions, self.keys, order)
        )

    def upsert_timed(
        self, rows: DataFrame, batch_id: int, order: Sequence[str], millis: Column
    ) -> None:
        """Like :meth:`upsert`, but track each key's minimum stored event time in ``earliest_ms``.

        That time never increases. A reader that uses it for lateness therefore accepts a prefix of
        each key's entries, and never gets a replacement without the preceding retraction.
        """

        def combine(versions: DataFrame) -> DataFrame:
            latest = F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("_row")
            merged = versions.groupBy(*self.keys).agg(
                latest, F.min(EARLIEST_MS_COLUMN).alias(EARLIEST_MS_COLUMN)
            )
            return merged.select("_row.*", EARLIEST_MS_COLUMN).withColumn(
                EARLIEST_MS_COLUMN, F.least(EARLIEST_MS_COLUMN, millis)
            )

        self.merge(
            rows.withColumn(EARLIEST_MS_COLUMN, F.lit(None).cast("long")),
            batch_id,
            combine,
        )

    def _revise(
        self, old_entries: DataFrame | None, rows: DataFrame, batch_id: int
    ) -> None:
        entries = _with_sign(rows.selectExpr(self._columns), 1)
        if old_entries is not None:
            entries = self._resolve(
                entries.unionByName(
                    old_entries.withColumn(SIGN_COLUMN, -F.col(SIGN_COLUMN))
                )
            )
        if self.file_format != "parquet":
            # Keep a Parquet copy for lookups by later batches; only Parquet allows data skipping.
            self._check_order(batch_id)
            parquet_copy = Folder(f"merged={batch_id}-{batch_id}", batch_id, batch_id)
            self._publish(entries, parquet_copy.name, "parquet")
            entries = self._load([parquet_copy])
        self.append(entries, batch_id)
        self.compact(batch_id)

    def _resolve(self, entries: DataFrame) -> DataFrame:
        net_entries = entries.groupBy(self._columns).agg(
            F.sum(SIGN_COLUMN).alias(SIGN_COLUMN)
        )
        return net_entries.filter(F.col(SIGN_COLUMN) != 0)


class SummaryTable(AppendTable):
    """Window aggregates versioned by write time ``ts``; reads return each key's latest row.

    The last column is a measure. A version in which it is null is a tombstone.
    """

    bookkeeping = (VERSION_COLUMN,)

    def read(
        self, before: int | None = None, scope: Transform = everything
    ) -> DataFrame:
        return super().read(before, scope).filter(~self._is_gone())

    def read_columns(self, *names: str) -> DataFrame:
        return (
            super().read_columns(*{*names, self._row_schema.names[-1]}).select(*names)
        )

    def net_changes(self, entries: DataFrame) -> DataFrame:
        return self._resolve(entries.drop(BATCH_COLUMN)).withColumn(
            TOMBSTONE_COLUMN, self._is_gone()
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write new versions of ``rows``."""
        self.append(_with_write_timestamp(rows), batch_id)
        self.compact(batch_id)

    def correct(self, rows: DataFrame) -> None:
        """Write new versions from outside the table's job.

        Corrections count down from batch -1, so they never collide with the job's batch ids.
        """
        min_batch_id = min([0, *(folder.first for folder in self._folders())])
        self._publish(
            _with_write_timestamp(rows),
            f"{BATCH_COLUMN}={min_batch_id - 1}",
            self.file_format,
        )

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Add ``deltas`` to the window counts, deleting rows whose counts all return to zero."""
        net_deltas = self._sum_counts(deltas).filter(~self._is_gone())
        if not self.exists(before=batch_id):
            self.write(net_deltas, batch_id)
            return
        with cached(net_deltas):
            existing = self.read(batch_id, key_filter(net_deltas, self.keys))
            self.write(self._sum_counts(net_deltas.unionByName(existing)), batch_id)

    def _sum_counts(self, rows: DataFrame) -> DataFrame:
        sums = {
            name: F.sum(name)
            for name in self._row_schema.names
            if name not in self.keys
        }
        any_nonzero = reduce(or_, [total != 0 for total in sums.values()])
        counts = [
            F.when(any_nonzero, total).alias(name) for name, total in sums.items()
        ]
        return rows.groupBy(*self.keys).agg(*counts)

    def _is_gone(self) -> Column:
        return F.col(self._columns[-1]).isNull()

    def _resolve(self, entries: DataFrame) -> DataFrame:
        return latest_per_key(entries, self.keys, [VERSION_COLUMN])
