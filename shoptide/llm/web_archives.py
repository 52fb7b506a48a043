"""Write ZIP-packaged web archives (WACZ) and read their records without extracting them.

A package contains WARC files under ``archive/``, stored without ZIP compression, and CDXJ indexes
under ``indexes/``. Reading has two steps. ``read_index`` parses the directories and indexes into a
DataFrame of byte ranges, which can be filtered like any other. ``read_records`` then distributes
the ranges across tasks, so a large package is read in parallel and filtered records are not fetched.

A corrupt package or record fails the job with an error naming it; nothing is skipped silently.
"""

import hashlib
import json
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import lru_cache, partial
from itertools import chain, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoptide.llm.columns import null_to_empty
from shoptide.llm.files import open_random_access, published_file
from shoptide.llm.warc import (
    REVISIT_MIME,
    Capture,
    Page,
    Record,
    parse_record,
    payload_digest,
)
from shoptide.llm.zip_directory import (
    STORED,
    CorruptArchiveError,
    list_members,
    iter_member_lines,
)
from shoptide.operators.skew import salted_lookup
from shoptide.sources.tables import read_table
from shoptide.storage import list_child_names, full_uri, materialize, scratch_folder

_WARC_NAME = "data.warc.gz"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
# Records within the maximum gap are coalesced into one range read, up to the target read size.
_MAX_GAP_BYTES = 1 << 16
_RANGE_READ_BYTES = 1 << 21

_INDEX_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "mime": pa.string(),
        "digest": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
    }
)


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 512 + len(row.get("payload") or b"")
        if buffered_bytes >= _RANGE_READ_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _json_line(**fields: object) -> bytes:
    return f"{json.dumps(fields)}\n".encode()


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write a ZIP member and return its entry for the package manifest."""
    checksum, size = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            checksum.update(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "bytes": size,
        "hash": f"sha256:{checksum.hexdigest()}",
    }


def _write_package(uri: str, captures: Iterable[Capture]) -> None:
    index = []
    pages = [_json_line(format="json-pages-1.0", id="pages", title="All Pages")]

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for capture in captures:
            record = capture.record()
            index.append(capture.index_line(_WARC_NAME, offset, len(record)).encode())
            pages.append(
                _json_line(url=capture.page.uri(), ts=capture.time.isoformat())
            )
            offset += len(record)
            yield record

    with published_file(uri) as file, zipfile.ZipFile(file, "w") as package:
        resources = [
            _add_member(package, f"archive/{_WARC_NAME}", iter_records()),
            _add_member(package, "indexes/index.cdxj", sorted(index)),
            _add_member(package, "pages/pages.jsonl", pages),
        ]
        manifest = _json_line(
            profile="data-package", wacz_version="1.1.1", resources=resources
        )
        _add_member(package, "datapackage.json", [manifest])


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, time: datetime
) -> Iterator[pa.RecordBatch]:
    def build_capture(row: dict) -> Capture:
        page = Page(**row["page"])
        first_page = Page(**(row["first"] or row["page"]))
        original = None if page == first_page else first_page
        return Capture(
            page, time, row["payload"], payload_digest(row["payload"]), original
        )

    captures = map(build_capture, _batches_to_rows(batches))
    if first_capture := next(captures, None):
        uri = f"{folder}/part-{TaskContext.get().partitionId():06d}.wacz"
        _write_package(uri, chain([first_capture], captures))
        yield pa.record_batch({"package": [uri]})


def write_packages(
    pages: DataFrame,
    folder: str,
    time: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Archive ``(page_id, url, html)`` to a new, shared ``folder`` and return the ``package`` URIs.

    Each task writes one package, timestamped ``time`` (default: now). Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the first page by id (nulls last), then URL, gets
    a response record and the rest get revisit records. Null html is treated as empty and a missing
    URL becomes ``urn:page:<id>``. Duplicate rows are written once per occurrence. Other columns are
    ignored, and empty input produces no packages.
    """
    spark = pages.sparkSession
    if list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    payload = null_to_empty("html").cast("binary")
    page = F.struct(
        F.col("page_id").alias("page_id"), F.make_valid_utf8("url").alias("url")
    )
    hashed_pages = pages.select(page, payload, F.sha1(payload)).toDF(
        "page", "payload", "sha"
    )
    first_page = F.min(F.struct(F.isnull("page.page_id"), "page")).page
    duplicates = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha")
        .agg(first_page.alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    joined = salted_lookup(hashed_pages, materialize(duplicates, "payloads"), ["sha"])
    time = (time or datetime.now()).astimezone(timezone.utc).replace(microsecond=0)
    write = partial(_write_partition, folder=full_uri(spark, folder), time=time)
    return materialize(
        joined.drop("sha").mapInArrow(write, "package string"), "packages"
    )


def list_packages(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Recursively list the ``package`` URIs under a folder."""
    reader = spark.read.format("binaryFile").options(pathGlobFilter=pattern)
    files = reader.option("recursiveFileLookup", "true").load(folder)
    return files.select(F.col("_metadata.file_path").alias("package"))


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    try:
        with open_random_access(package) as file:
            yield file
    except (ValueError, EOFError, zlib.error) as error:
        raise CorruptArchiveError(f"{package}: {error}") from error


def _read_index_entries(package: str) -> Iterator[dict]:
    with _open_package(package) as file:
        members = {member.name: member for member in list_members(file)}
        indexes = [
            member for name, member in members.items() if name.endswith(_INDEX_SUFFIXES)
        ]
        if not indexes:
            raise CorruptArchiveError("there is no index")
        for line in chain.from_iterable(
            iter_member_lines(file, index) for index in indexes
        ):
            if line.startswith(b"!"):
                continue
            _, timestamp, json_text = line.decode().split(" ", 2)
            fields = json.loads(json_text)
            warc = members.get(f"archive/{fields['filename']}")
            offset, length = int(fields["offset"]), int(fields["length"])
            if not warc or warc.method != STORED or offset + length > warc.size:
                raise CorruptArchiveError(
                    f"{fields['filename']} is missing, compressed or too short"
                )
            location = {
                "package": package,
                "offset": warc.offset + offset,
                "length": length,
            }
            yield fields | location | {"timestamp": timestamp}


def _read_partition_count(df: DataFrame) -> int:
    """Return a partition count for small, I/O-heavy rows that Spark would coalesce into one task."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per indexed record of each distinct, non-null ``package``.

    Each row has the record's ``package``, ``offset``, ``length``, ``url``, ``timestamp``, ``mime``
    and ``digest``. For a revisit, ``original`` is the location of the original record with the
    same digest, if any of the packages contains one.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package_entries = (
            _read_index_entries(row["package"]) for row in _batches_to_rows(batches)
        )
        return _rows_to_batches(chain.from_iterable(package_entries), _INDEX_SCHEMA)

    uris = (
        packages.select("package")
        .dropna()
        .repartition(_read_partition_count(packages), "package")
    )
    entries = materialize(
        uris.distinct().mapInArrow(read_partition, from_arrow_schema(_INDEX_SCHEMA)),
        "index",
    )
    is_revisit = F.col("mime").eqNullSafe(REVISIT_MIME)
    location = F.struct("package", "offset", "length")
    originals = (
        entries.groupBy("digest")
        .agg(
            F.min(F.when(~is_revisit, location)).alias("original"),
            F.max(is_revisit).alias("needed"),
        )
        .where("needed")
        .drop("needed")
    )
    resolved = salted_lookup(entries, materialize(originals, "originals"), ["digest"])
    return resolved.withColumn("original", F.when(is_revisit, F.col("original")))


def _coalesce_reads(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group nearby entries into single range reads. Entries must be sorted by offset."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["offset"] - group[-1]["offset"] - group[-1]["length"] > _MAX_GAP_BYTES
            or entry["offset"] - group[0]["offset"] > _RANGE_READ_BYTES
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _fetch_records(entries: Iterable[dict]) -> Iterator[tuple[dict, Record]]:
    for package, package_entries in groupby(entries, lambda entry: entry["package"]):
        with _open_package(package) as file:
            for group in _coalesce_reads(package_entries):
                start = group[0]["offset"]
                end = max(entry["offset"] + entry["length"] for entry in group)
                data = file.read_at(end - start, start)
                for entry in group:
                    pos = entry["offset"] - start
                    yield entry, parse_record(data[pos : pos + entry["length"]])


def _build_record_rows(entries: Iterable[dict]) -> Iterator[dict]:
    @lru_cache(maxsize=64)
    def fetch_original(package: str, offset: int, length: int) -> Record:
        [(_, record)] = _fetch_records(
            [{"package": package, "offset": offset, "length": length}]
        )
        return record

    for entry, record in _fetch_records(entries):
        record_type = record.headers.get("warc-type")
        original = fetch_original(**entry["original"]) if entry["original"] else None
        payload_record = original if record_type == "revisit" else record
        yield {
            "page_id": record.page_id(),
            "url": record.headers.get("warc-target-uri"),
            "record_type": record_type,
            "headers": record.headers,
            "payload": payload_record and payload_record.payload,
            "payload_digest": payload_record and payload_digest(payload_record.payload),
            "refers_to": original and original.page_id(),
        }


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records for any subset of the rows returned by ``read_index``.

    Each row has ``page_id``, ``url``, ``record_type``, all WARC ``headers``, the ``payload`` and a
    ``payload_digest`` computed from it. A revisit gets its original's payload, with the original's
    page id in ``refers_to``; these are null if the original was not found.
    """
    offset_bucket = F.expr(f"offset div {_RANGE_READ_BYTES}")
    return (
        index.select("package", "offset", "length", "original")
        .repartition(_read_partition_count(index), "package", offset_bucket)
        .sortWithinPartitions("package", "offset")
        .mapInArrow(
            lambda batches: _rows_to_batches(
                _build_record_rows(_batches_to_rows(batches)), _RECORDS_SCHEMA
            ),
            from_arrow_schema(_RECORDS_SCHEMA),
        )
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read them back and return a summary of each record."""
    packages = write_packages(
        read_table(spark, sf_dir, "pages"), scratch_folder(spark, "wacz")
    )
    return read_records(read_index(packages)).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )
