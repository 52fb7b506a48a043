"""All pages, addresses and damaged files here are made up for the tests."""

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from shoptide.llm.web_archives import (
    list_packages,
    read_index,
    read_records,
    write_packages,
)
from shoptide.llm.zip_directory import (
    CorruptArchiveError,
    list_members,
    iter_member_lines,
)
from tests.llm.corpus import generate_text, table
from tests.support.compare import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"
RESULT_COLUMNS = (
    "page_id",
    "record_type",
    "refers_to",
    "string(payload)",
    "payload_digest",
)


def build_zip_archive(members: dict[str, bytes], comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, data in members.items():
            is_uncompressed = name.startswith("archive/")
            archive.writestr(
                name,
                data,
                zipfile.ZIP_STORED if is_uncompressed else zipfile.ZIP_DEFLATED,
            )
    return buffer.getvalue()


@pytest.mark.parametrize("zip64", [False, True])
def test_members_are_located_without_extraction(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 3)
    members = {
        "archive/é": b"stored bytes",
        "deflated": b"a\n\nb",
        "twice.gz": gzip.compress(b"c\nd") + gzip.compress(b"e\n"),
    }
    data = build_zip_archive(members, comment=b"PK\x05\x06" + b"a false end record" * 2)
    assert (b"PK\x06\x06" in data) == zip64
    file = pa.BufferReader(data)
    stored, *deflated = list_members(file)
    assert (stored.name, data[stored.offset :][: stored.size]) == (
        "archive/é",
        b"stored bytes",
    )
    assert [list(iter_member_lines(file, member)) for member in deflated] == [
        [b"a", b"b"],
        [b"c", b"de"],
    ]


@pytest.mark.parametrize("damage", [slice(0, 0), slice(0, -5), slice(9, None)])
def test_truncated_archive_is_rejected(damage):
    with pytest.raises(CorruptArchiveError):
        list(list_members(pa.BufferReader(build_zip_archive({"a": b"b"})[damage])))


def expected_row(page_id, html, refers_to=None):
    digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    return page_id, "revisit" if refers_to else "response", refers_to, html, digest


def test_edge_case_pages_round_trip(spark, tmp_path):
    adversarial_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    long_html = generate_text(500_000, 1)
    rows = [
        (5, "http://a.example/x y\r\nEvil: 1", adversarial_html),
        (2, None, adversarial_html),
        (None, "", adversarial_html),
    ]
    rows += [
        (3, "u", None),
        (4, "u", ""),
        (6, "u", long_html),
        (7, "u", "twice"),
        (7, "u", "twice"),
    ]
    output_dir = tmp_path / "web archive"
    write_packages(table(spark, rows, PAGES_SCHEMA), str(output_dir))

    records_df = read_records(read_index(list_packages(spark, str(output_dir))))
    expected = [
        (5, adversarial_html, 2),
        (2, adversarial_html),
        (None, adversarial_html, 2),
        (3, ""),
        (4, "", 3),
        (6, long_html),
    ]
    expected += [(7, "twice")] * 2
    assert_same_rows(
        records_df.selectExpr(*RESULT_COLUMNS), [expected_row(*row) for row in expected]
    )
    for path in output_dir.iterdir():
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"
    with pytest.raises(FileExistsError):
        write_packages(table(spark, rows[:1], PAGES_SCHEMA), str(output_dir))


def test_small_payloads_are_not_deduplicated_and_revisits_resolve_after_filtering(
    spark, tmp_path
):
    pages_df = table(
        spark,
        [(n, f"u{n}", "large" if n % 2 else "tiny") for n in range(1, 5)],
        PAGES_SCHEMA,
    )
    index_df = read_index(write_packages(pages_df, str(tmp_path), min_revisit_bytes=5))
    records_df = read_records(index_df.filter("url > 'u2'")).selectExpr(*RESULT_COLUMNS)
    assert_same_rows(records_df, [expected_row(3, "large", 1), expected_row(4, "tiny")])


def test_reads_third_party_package(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nNote: one\r\n two\r\nContent-Length: 2\r\n\r\nhi"
    entry = {"filename": "b.warc", "offset": "4", "length": str(len(record))}
    index = gzip.compress(f"!meta 0 {{}}\nkey 2020 {json.dumps(entry)}".encode())
    members = {
        "indexes/i.cdx.gz": index,
        "archive/a.warc": b"",
        "archive/b.warc": b"skip" + record,
    }
    (tmp_path / "foreign.zip").write_bytes(build_zip_archive(members))
    [actual] = read_records(read_index(list_packages(spark, str(tmp_path)))).collect()
    assert (actual.record_type, actual.payload) == ("resource", b"hi")
    assert actual.headers["note"] == "one two"

    (tmp_path / "bare.zip").write_bytes(build_zip_archive({"archive/a.warc": record}))
    with pytest.raises(Exception, match="bare.zip: there is no index"):
        read_index(list_packages(spark, str(tmp_path)))


def test_empty_input_writes_no_packages(spark, tmp_path):
    packages_df = write_packages(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert packages_df.count() == read_records(read_index(packages_df)).count() == 0
