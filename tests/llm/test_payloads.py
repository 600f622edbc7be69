"""Test HTTP body dechunking, decompression and charset detection. All bodies and corruption are synthetic."""

import gzip
import zlib

import pyarrow as pa
import pytest

from logweir.llm import payloads, warc

CONTENT = b"<p>Some words, and some more words.</p>" * 50
COMPRESSED_PAYLOADS = [
    ("gzip", gzip.compress(CONTENT)),
    ("deflate", zlib.compress(CONTENT)),
    ("Deflate", zlib.compress(CONTENT, wbits=-zlib.MAX_WBITS)),
    ("br", pa.compress(CONTENT, "brotli", asbytes=True)),
    ("zstd", pa.compress(CONTENT, "zstd", asbytes=True)),
    ("gzip, identity, br", pa.compress(gzip.compress(CONTENT), "brotli", asbytes=True)),
]


def response(header_name, header_value, body):
    return warc.Message("HTTP/1.1 200 OK", [(header_name, header_value)], body)


@pytest.mark.parametrize(
    "encoding, body", COMPRESSED_PAYLOADS, ids=dict(COMPRESSED_PAYLOADS)
)
def test_decompresses_valid_bodies_and_rejects_truncated_or_oversized(
    encoding, body, monkeypatch
):
    assert (
        payloads.decompress_payload(response("Content-Encoding", encoding, body))
        == CONTENT
    )
    with pytest.raises(ValueError):
        payloads.decompress_payload(response("Content-Encoding", encoding, body[:-5]))
    monkeypatch.setattr(payloads, "_MAX_UNPACKED_BYTES", len(CONTENT) // 2)
    with pytest.raises(ValueError):
        payloads.decompress_payload(response("Content-Encoding", encoding, body))


def test_already_dechunked_body_is_unchanged():
    body = b"Dear reader,\nthe first letters of this text are hexadecimal digits."
    assert payloads.dechunk_body(response("Transfer-Encoding", "chunked", body)) == body


@pytest.mark.parametrize(
    "text, encoding, content_type",
    [
        ("“5 €”", "cp1252", "text/html; charset=iso-8859-1"),
        ("<meta charset=gb2312>镕", "gbk", "text/html"),
        (
            "<META http-equiv=x content='text/html; charset=koi8-r'>да",
            "koi8-r",
            "text/html",
        ),
        ("<meta charset=koi8-r>é", "utf-8", "text/html; charset=utf-8"),
        ("<meta charset=UTF-16>é", "utf-8", "text/html"),
        ("<script charset=latin1></script>é", "utf-8", "text/html"),
        ("Write <meta charset=latin1> for é", "utf-8", "text/plain"),
        ("\\u0041", "utf-8", "text/html; charset=unicode_escape"),
        ("41", "utf-8", "text/html; charset=hex"),
        ("é", "utf-16", "text/html; charset=latin1"),
    ],
)
def test_charset_detection_follows_browser_rules(text, encoding, content_type):
    assert (
        payloads.decode_text(
            text.encode(encoding), content_type, "html" in content_type
        )
        == text
    )
