"""Serialize and parse individual WARC 1.1 records, and build their CDXJ index lines."""

import base64
import gzip
import hashlib
import json
import string
import uuid
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

from shoptide.llm.zip_directory import CorruptArchiveError

REVISIT_MIME = "warc/revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, without an algorithm prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class Page(NamedTuple):
    page_id: int | None
    url: str | None

    def uri(self) -> str:
        """Return the URL percent-encoded for use in a header, falling back to a page id URN."""
        return (
            quote(self.url, safe=string.punctuation)
            if self.url
            else f"urn:page:{self.page_id}"
        )

    def record_id(self, digest: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.uri()} {self.page_id} {digest}').urn}>"


class Capture(NamedTuple):
    """A fetched page. It is a revisit if ``original`` refers to a page with the same payload."""

    page: Page
    time: datetime
    payload: bytes
    digest: str
    original: Page | None

    def record(self) -> bytes:
        """Serialize the record as a separate gzip member, so that it can be read independently."""
        block = (
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(self.payload)}\r\n\r\n"
        ).encode()
        date = f"{self.time:%Y-%m-%dT%H:%M:%SZ}"
        headers = {
            "WARC-Type": "revisit" if self.original else "response",
            "WARC-Record-ID": self.page.record_id(self.digest),
            "WARC-Date": date,
            "WARC-Target-URI": self.page.uri(),
            "WARC-Page-Number": self.page.page_id,
            "WARC-Payload-Digest": f"sha1:{self.digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if self.original:
            headers["WARC-Profile"] = _REVISIT_PROFILE
            headers["WARC-Refers-To"] = self.original.record_id(self.digest)
            headers["WARC-Refers-To-Target-URI"] = self.original.uri()
            headers["WARC-Refers-To-Date"] = date
        else:
            block += self.payload
        headers["Content-Length"] = len(block)
        lines = [
            f"{name}: {value}" for name, value in headers.items() if value is not None
        ]
        header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
        return gzip.compress(
            header_bytes + _BLANK_LINE + block + _BLANK_LINE, compresslevel=3, mtime=0
        )

    def index_line(self, filename: str, offset: int, length: int) -> str:
        uri = self.page.uri()
        host, _, path = uri.lower().split("://", 1)[-1].partition("/")
        sort_key = (
            ",".join(reversed(host.removeprefix("www.").split("."))) + f")/{path}"
        )
        fields = {
            "url": uri,
            "mime": REVISIT_MIME if self.original else "text/html",
            "status": 200,
            "digest": f"sha1:{self.digest}",
            "filename": filename,
            "offset": offset,
            "length": length,
        }
        return f"{sort_key} {self.time:%Y%m%d%H%M%S} {json.dumps(fields)}\n"


class Record(NamedTuple):
    """A parsed record with lowercase header names. For HTTP, ``payload`` is the raw body."""

    headers: dict[str, str]
    payload: bytes

    def page_id(self) -> int | None:
        page_number = self.headers.get("warc-page-number")
        return int(page_number) if page_number else None


def parse_record(data: bytes) -> Record:
    """Parse a single gzipped or uncompressed WARC record."""
    if data.startswith(_GZIP_MAGIC):
        data = gzip.decompress(data)
    header_bytes, _, rest = data.partition(_BLANK_LINE)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdigit()
        or int(length) > len(rest)
    ):
        raise CorruptArchiveError("this is no whole WARC record")
    block = rest[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return Record(headers, block.partition(_BLANK_LINE)[2] if is_http else block)
