"""Derive metadata (WAT) and plain-text (WET) records from the responses in a web archive.

Responses are converted map-side, without a shuffle. A derived record's id is computed from its
source record and its date is copied from it, so task retries and reruns produce byte-identical
output.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from logweir.llm import html_page, payloads, tasks, warc
from logweir.llm.columns import to_utf8_bytes

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_STATUS_LINE = re.compile(r"(HTTP/\S+) +([0-9]{3}) *(.*)")


def build(records: DataFrame) -> DataFrame:
    """Convert a table of WARC records to rows of ``kind``, ``record`` and ``problem``.

    Every response produces a ``metadata`` record: JSON with all its WARC and HTTP headers, digest
    verification results, and an HTML page's title, meta tags and links. A successful HTML or
    plain-text response also produces a ``conversion`` record with the full text, even if empty.
    Both reference their source in WARC-Refers-To, and the metadata record references the conversion
    record in WARC-Concurrent-To.

    A response that is truncated, fails a digest check, is not HTTP or cannot be decoded produces
    only metadata, with ``problem`` set. A row that is null or is not a WARC record with an id is
    passed through as ``unreadable``. Other record types are skipped. Rows are not deduplicated, and
    other columns are ignored.
    """
    output_schema = "kind string, record binary, problem string"
    return tasks.map_batches(
        records.select(to_utf8_bytes("record")),
        partial(_flat_map_records, _derive),
        output_schema,
    )


def write(records: DataFrame, folder: str) -> None:
    """Write the records that :func:`build` derives to a new folder, compressing in the same pass.

    Output is partitioned into ``kind=metadata`` and ``kind=conversion``. Unreadable rows are
    dropped.
    """
    contents = records.select(to_utf8_bytes("record"))
    output_schema = "kind string, record binary"
    members = tasks.map_batches(
        contents, partial(_flat_map_records, _derive_members), output_schema
    )
    warc.write_members(members, folder, by=["kind"])


def _flat_map_records(
    derive: Callable[[bytes], Iterator[tuple]],
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (contents,) in tasks.chunks(batch[0]):
            yield tasks.to_batch(
                (row for content in contents for row in derive(content)), schema
            )


def _derive_members(content: bytes) -> Iterator[tuple[str, bytes]]:
    return (
        (kind, warc.member(record))
        for kind, record, _ in _derive(content)
        if kind != "unreadable"
    )


def _derive(content: bytes) -> Iterator[tuple[str, bytes, str | None]]:
    source = warc.Message.parse(content)
    fields = source.by_name()
    if not source.first_line.startswith("WARC/") or not fields.get("warc-record-id"):
        yield "unreadable", content, "not a WARC record"
        return
    if fields.get("warc-type", "").lower() != "response":
        return

    response = warc.Message.parse(source.body)
    status = _STATUS_LINE.fullmatch(response.first_line)
    digest_checks = {
        "Block": warc.digest_matches(fields.get("warc-block-digest"), source.body),
        "Payload": _payload_digest_matches(fields.get("warc-payload-digest"), response),
    }
    page = problem = None
    if source.declared_length() != len(source.body):
        problem = "wrong length"
    elif not status:
        problem = "not HTTP"
    elif False in digest_checks.values():
        problem = "wrong digest"
    else:
        try:
            page = _parse_page(response)
        except ValueError:
            problem = "undecodable payload"

    source_hash = hashlib.sha1(content).hexdigest()
    link_fields = []
    if page and status[2].startswith("2"):
        header = _build_header(
            "conversion", "text/plain; charset=utf-8", source_hash, fields
        )
        yield "conversion", warc.record(
            header, page.text.encode("utf-8", "replace")
        ), None
        link_fields = [("WARC-Concurrent-To", dict(header)["WARC-Record-ID"])]
    http_metadata = status and _build_response_metadata(response, status, page)
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": _fields_to_dict(source.fields),
        "Digests-Verified": digest_checks,
        "Problem": problem,
        "Payload-Metadata": {"HTTP-Response-Metadata": http_metadata},
    }
    metadata_json = json.dumps({"Envelope": envelope}, separators=(",", ":")).encode()
    header = (
        _build_header("metadata", "application/json", source_hash, fields) + link_fields
    )
    yield "metadata", warc.record(header, metadata_json), problem


def _build_header(
    kind: str, content_type: str, source_hash: str, source_fields: dict[str, str]
) -> warc.Fields:
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"urn:sha1:{source_hash}#{kind}")
    header = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": source_fields.get("warc-date"),
        "WARC-Target-URI": source_fields.get("warc-target-uri"),
        "WARC-Refers-To": source_fields["warc-record-id"],
        # An extension field, since WARC-Payload-Digest would describe the new record's own block.
        "WARC-Refers-To-Payload-Digest": source_fields.get("warc-payload-digest"),
        "WARC-Truncated": source_fields.get("warc-truncated"),
        "Content-Type": content_type,
    }
    return [(name, value) for name, value in header.items() if value]


def _build_response_metadata(
    response: warc.Message, status: re.Match, page: html_page.Page | None
) -> dict:
    return {
        "Response-Message": dict(zip(("Version", "Status", "Reason"), status.groups())),
        "Headers": _fields_to_dict(response.fields),
        "Entity-Length": len(response.body),
        "Entity-Digest": warc.digest(response.body),
        "HTML-Metadata": page
        and {"Head": {"Title": page.title, "Metas": page.metas}, "Links": page.links},
    }


def _fields_to_dict(fields: warc.Fields) -> dict[str, str | list[str]]:
    """Map field names to values, collecting the values of a repeated field into a list."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in fields:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }


def _payload_digest_matches(
    expected_digest: str | None, response: warc.Message
) -> bool | None:
    """Check the digest against the raw or dechunked payload, as crawlers may hash either."""
    return warc.digest_matches(expected_digest, response.body) or warc.digest_matches(
        expected_digest, payloads.dechunk_body(response)
    )


def _parse_page(response: warc.Message) -> html_page.Page | None:
    """Parse the response body, or return None if it is neither HTML nor plain text."""
    content_type = response.by_name().get("content-type", "text/html").lower()
    is_html = content_type.startswith(_HTML_TYPES)
    if not is_html and not content_type.startswith("text/plain"):
        return None
    text = payloads.decode_text(
        payloads.decompress_payload(response), content_type, is_html
    )
    return html_page.parse(text) if is_html else html_page.Page(text=text)
