"""Decode HTTP response bodies to text: chunked transfer encoding, compression and charsets."""

import codecs
import contextlib
import re
import zlib

import pyarrow as pa

from logweir.llm import warc

_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*|\r)?\n")
_CHARSET = re.compile(r"""charset *= *["']?([\w:.-]+)""", re.ASCII | re.IGNORECASE)
_META_CHARSET = re.compile(rf"<meta\s[^<>]*?{_CHARSET.pattern}", _CHARSET.flags)

# Arrow codec names for the content encodings that zlib does not support.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# Maps declared charsets to the supersets that browsers decode them with.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "big5": "big5hkscs",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "shift_jis": "cp932",
}

# Python codecs that are not valid web charsets.
_NON_CHARSET_CODECS = {
    "idna",
    "punycode",
    "raw-unicode-escape",
    "unicode-escape",
    "utf-7",
}

# HTML must declare its charset within this many bytes.
_CHARSET_SNIFF_BYTES = 1024
# Reject payloads that decompress beyond this size to avoid running out of memory.
_MAX_UNPACKED_BYTES = 1 << 28


def dechunk_body(response: warc.Message) -> bytes:
    """Decode chunked transfer encoding. Some crawlers dechunk the body but leave the header."""
    if "chunked" not in response.by_name().get("transfer-encoding", "").lower():
        return response.body
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(response.body, position):
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(response.body[size_match.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else response.body


def decompress_payload(response: warc.Message) -> bytes:
    """Return the dechunked, decompressed payload. Raise ValueError if decompression fails."""
    payload = dechunk_body(response)
    encodings = (
        response.by_name().get("content-encoding", "").lower().replace(",", " ").split()
    )
    try:
        for encoding in reversed(encodings):
            if payload and encoding != "identity":
                payload = _decompress(payload, encoding)
    except (OSError, zlib.error) as error:
        raise ValueError("the payload is damaged") from error
    return payload


def decode_text(payload: bytes, content_type: str, is_html: bool) -> str:
    """Decode using the BOM, header or meta tag charset, in that order, falling back to UTF-8."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if payload.startswith(bom)
    ]
    prefix = payload[:_CHARSET_SNIFF_BYTES].decode("latin-1") if is_html else ""
    # Ignore UTF-16/32 declarations: a tag readable as single bytes cannot be in either encoding.
    meta_charsets = [
        name
        for name in _META_CHARSET.findall(prefix)
        if not re.match("(?i)utf-?[13]", name)
    ]
    for name in (*bom_charsets, *_CHARSET.findall(content_type), *meta_charsets):
        with contextlib.suppress(LookupError, UnicodeError):
            if (codec := codecs.lookup(name).name) not in _NON_CHARSET_CODECS:
                return payload.decode(_CHARSET_SUPERSETS.get(codec, codec), "replace")
    return payload.decode("utf-8", "replace")


def _decompress(payload: bytes, encoding: str) -> bytes:
    if encoding in _ARROW_CODECS:
        stream = pa.CompressedInputStream(
            pa.BufferReader(payload), _ARROW_CODECS[encoding]
        )
        content = bytearray()
        while chunk := stream.read(1 << 20):
            content += chunk
            if len(content) > _MAX_UNPACKED_BYTES:
                raise ValueError("the payload is too large")
        return bytes(content)
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    try:
        return _inflate(payload, 32 + zlib.MAX_WBITS)
    except zlib.error:
        if encoding != "deflate":
            raise
        # Many servers send raw deflate without the required zlib header.
        return _inflate(payload, -zlib.MAX_WBITS)


def _inflate(payload: bytes, window_bits: int) -> bytes:
    inflater = zlib.decompressobj(window_bits)
    content = inflater.decompress(payload, _MAX_UNPACKED_BYTES)
    if not inflater.eof:
        raise ValueError("the payload is cut short or too large")
    return content
