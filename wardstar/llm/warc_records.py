"""Encode and decode WARC 1.1 records, one gzip member per record to allow byte-range reads."""

import base64
import gzip
import uuid
from typing import NamedTuple

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3


class Record(NamedTuple):
    """A page capture. A revisit references the original response instead of storing the payload."""

    record_type: str
    page_id: int | None
    url: str
    sha1: str
    payload: bytes
    original_id: int | None = None
    original_url: str | None = None


def _record_id(page_id: int | None, url: str, sha1: str) -> str:
    """Return a deterministic id, so a revisit can reference a response written by any task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {sha1}')}>"


def encode_record(record: Record, date: str) -> bytes:
    """Serialize and gzip a record. Page ids use the extension headers `Page-ID` and `Refers-To-ID`."""
    block = _HTTP_HEAD % len(record.payload) + _BLANK_LINE
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.url, record.sha1),
        "WARC-Date": date,
        "WARC-Target-URI": record.url,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(record.sha1)).decode()}",
        "Page-ID": record.page_id,
    }
    if record.record_type == RESPONSE:
        block += record.payload
    else:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Refers-To": _record_id(
                record.original_id, record.original_url, record.sha1
            ),
            "WARC-Refers-To-Target-URI": record.original_url,
            "WARC-Refers-To-Date": date,
            "Refers-To-ID": record.original_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0
    )


def decode_record(gzip_member: bytes) -> Record:
    """Parse the record in a single gzip member. Revisits are returned with an empty payload."""
    header, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or body[int(fields["Content-Length"]) :] != _BLANK_LINE
    ):
        raise ValueError("This is not a whole WARC record.")
    page_id, original_id = (fields.get(name) for name in ("Page-ID", "Refers-To-ID"))
    return Record(
        fields["WARC-Type"],
        page_id and int(page_id),
        fields["WARC-Target-URI"],
        base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        body.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)[2],
        original_id and int(original_id),
        fields.get("WARC-Refers-To-Target-URI"),
    )
