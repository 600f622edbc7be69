"""Tests for WARC files and derived records. All sites, pages and corrupt records are synthetic."""

import gzip
import json
import zlib
from collections import Counter

import pytest

from logweir.llm import derivatives, html_page, jobs, warc
from tests.llm.corpus import to_multiset, frame, read_sample_rows, with_clashing_columns

PAGE = """<!DOCTYPE html><html><head><meta name=author content="A &amp; B"><title>A
title</title><style>p{}</style><script>var t="</p>";</script></head><body><!-- <p>no -->
<h1>Caf&eacute;</h1><p title="a > b">One <b>bo</b>ld
word<br>1 < 2 <A HREF='/next?a=1&amp;b=2'>go <i>on</i></a><img src=x.png></body>"""
TEXT = "Café\nOne bold word\n1 < 2 go on"


def response(record_id, body, *headers, status="200 OK", payload_digest=None):
    http = "\r\n".join([f"HTTP/1.1 {status}", *headers, "", ""]).encode() + body
    fields = [
        ("WARC-Type", "response"),
        ("WARC-Record-ID", f"<urn:test:{record_id}>"),
        ("WARC-Date", "2024-01-07T00:00:00Z"),
        ("WARC-Target-URI", f"https://example.org/{record_id}"),
        ("WARC-Payload-Digest", payload_digest or warc.digest(body)),
    ]
    return warc.record(fields, http)


def records(spark, contents):
    return with_clashing_columns(frame(spark, zip(contents), "record binary"))


def derive_records(spark, contents):
    """Build and validate derivatives, returning (message, problem) keyed by (kind, source ID)."""
    derived = {}
    for kind, content, problem in derivatives.build(records(spark, contents)).collect():
        message = warc.Message.parse(content)
        assert warc.digest_matches(message.by_name()["warc-block-digest"], message.body)
        assert message.declared_length() == len(message.body)
        source_id = int(
            message.by_name()["warc-refers-to"].strip("<>").rpartition(":")[2]
        )
        derived[kind, source_id] = message, problem
    return derived


def test_derivatives_are_linked_and_preserve_source_metadata(spark):
    source = response(
        1, PAGE.encode(), "Set-Cookie: a", "Set-Cookie: b", "X-Long: one\r\n two"
    )
    derived = derive_records(spark, [source])
    (conversion, _), (metadata, _) = derived["conversion", 1], derived["metadata", 1]
    assert conversion.body.decode() == TEXT
    assert (
        metadata.by_name()["warc-concurrent-to"]
        == conversion.by_name()["warc-record-id"]
    )
    assert conversion.by_name()["warc-refers-to-payload-digest"] == warc.digest(
        PAGE.encode()
    )
    envelope = json.loads(metadata.body)["Envelope"]
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == dict(warc.Message.parse(source).fields)
    assert envelope["Digests-Verified"] == {"Block": True, "Payload": True}
    assert http["Headers"] == {"Set-Cookie": ["a", "b"], "X-Long": "one two"}
    assert http["HTML-Metadata"] == {
        "Head": {"Title": "A title", "Metas": [{"name": "author", "content": "A & B"}]},
        "Links": [
            {"path": "A@/href", "url": "/next?a=1&b=2", "text": "go on"},
            {"path": "IMG@/src", "url": "x.png"},
        ],
    }


def test_decodes_payloads_and_flags_corrupt_records(spark):
    chunked = b"2\r\n<p\r\n3;x\r\n>\xc3\xa9\r\n0\r\n\r\n"
    cases = [
        (response(0, chunked, "Transfer-Encoding: chunked"), "é"),
        (response(1, gzip.compress("é".encode()), "Content-Encoding: gzip"), "é"),
        (response(2, b"\xe9", "Content-Type: text/html; charset=ISO-8859-1"), "é"),
        (
            response(
                3, b"<meta charset=cp1252>\xe9", "Content-Type: text/html; charset=no"
            ),
            "é",
        ),
        (response(4, "é".encode("utf-16")), "é"),
        (response(5, b"<p> \xff", "Content-Type: text/plain"), "<p> �"),
        (response(6, b""), ""),
        (response(7, b"<p>word" * 300_000), "\n".join(["word"] * 300_000)),
        (response(8, b"\x89PNG", "Content-Type: image/png"), None),
        (response(9, b"gone", status="404 Not Found"), None),
    ]
    corrupt_cases = [
        (response(10, b"page", payload_digest=warc.digest(b"other")), "wrong digest"),
        (response(11, b"page")[:-1], "wrong length"),
        (response(12, b"page", status="fine"), "not HTTP"),
        (response(13, b"page", "Content-Encoding: gzip"), "undecodable payload"),
    ]
    derived = derive_records(spark, [content for content, _ in cases + corrupt_cases])
    texts = {
        n: msg.body.decode()
        for (kind, n), (msg, _) in derived.items()
        if kind == "conversion"
    }
    assert texts == {n: text for n, (_, text) in enumerate(cases) if text is not None}
    problems = [derived["metadata", n][1] for n in range(14)]
    assert problems == [None] * len(cases) + [problem for _, problem in corrupt_cases]


def test_handles_null_malformed_non_response_and_duplicate_rows(spark):
    request = warc.record(
        [("WARC-Type", "request"), ("WARC-Record-ID", "<urn:test:0>")], b"GET /"
    )
    contents = [None, b"", b"\xff\xfe", request, response(1, b"a"), response(1, b"a")]
    actual = to_multiset(derivatives.build(records(spark, contents)), "kind", "record")
    assert sorted((kind, count) for (kind, _), count in actual.items()) == [
        ("conversion", 2),
        ("metadata", 2),
        ("unreadable", 1),
        ("unreadable", 2),
    ]


EDGE_CASE_RECORDS = [
    response(1, bytes(range(256))),
    response(2, b"quotes\r\n\r\n" + response(3, b"another") + b"\r\n\r\nWARC/"),
    warc.record([("WARC-Type", "warcinfo")], b""),
    response(4, b"ends a line\r\n"),
    response(5, b"ends two\r\n\r\n"),
]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_files_round_trip(spark, tmp_path, compression):
    archive_dir = str(tmp_path / "archive")
    warc.write(
        records(spark, [*EDGE_CASE_RECORDS, None]).coalesce(1), archive_dir, compression
    )
    assert to_multiset(warc.read(spark, archive_dir), "record") == Counter(
        zip(EDGE_CASE_RECORDS)
    )


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    contents = [
        *EDGE_CASE_RECORDS,
        response(6, bytes(1 << 24)),
        response(7, b"after a long one"),
    ]
    warc.write(
        records(spark, contents).coalesce(1), str(tmp_path / "archive"), by=["label"]
    )
    [part_file] = (tmp_path / "archive" / "label=own").glob("part-*.warc.gz")
    members, remaining = [], part_file.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
        assert decompressor.eof
    assert list(filter(None, members)) == [
        content + b"\r\n\r\n" for content in contents
    ]
    assert (tmp_path / "archive" / "_SUCCESS").exists()
    assert to_multiset(warc.read(spark, str(part_file)), "record") == Counter(
        zip(contents)
    )


def test_reads_crawler_file_with_one_gzip_member_per_record(spark, tmp_path):
    members = [content + b"\r\n\r\n" for content in EDGE_CASE_RECORDS] + [
        EDGE_CASE_RECORDS[0][:-9]
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    actual = to_multiset(warc.read(spark, str(tmp_path)), "record")
    assert actual == Counter(zip([*EDGE_CASE_RECORDS, members[-1]]))


def test_archive_derivatives_end_to_end_on_sample_pages(spark, sample_dir, tmp_path):
    pages = dict(read_sample_rows(sample_dir, "pages", "page_id", "html"))
    crawl_df = records(
        spark, [response(page_id, html.encode()) for page_id, html in pages.items()]
    )
    derived_rows = jobs.archive_derivatives(
        crawl_df, str(tmp_path / "derived")
    ).collect()
    by_id = {row["record_id"]: row for row in derived_rows}
    metadata = {
        row["refers_to"]: row for row in derived_rows if row["kind"] == "metadata"
    }
    assert len(by_id) == 2 * len(pages)
    for page_id, html in pages.items():
        conversion = by_id[metadata[f"<urn:test:{page_id}>"]["concurrent_to"]]
        assert conversion["source_payload_digest"] == warc.digest(html.encode())
        assert conversion["block_digest"] == warc.digest(conversion["content"].encode())
        assert conversion["content"] and "track(" not in conversion["content"]


def test_archive_derivatives_handles_empty_input(spark, tmp_path):
    assert jobs.archive_derivatives(
        records(spark, []), str(tmp_path / "derived")
    ).isEmpty()


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<a x='", "<!--", "<script>", "<a href=x>y", "&#9"]
)
def test_parses_unclosed_markup_in_linear_time(unit):
    assert len(html_page.parse(unit * 100_000 + "9" * 5000).text) <= 105_000
