"""Read and write WARC (ISO 28500) files. DataFrames hold records in one binary column, ``record``.

A record consists of a version line, header fields, a blank line and a content block. In a file,
each record is followed by two CRLFs.
"""

import base64
import gzip
import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir import storage
from logweir.llm import tasks

Fields = list[tuple[str, str]]

_RECORD_PREFIX = b"WARC/"
_EMPTY_LINE = b"\r\n\r\n"
# Regex searches are several times faster when the pattern starts with a literal character.
_END_OF_HEAD = re.compile(rb"\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\n[ \t]+")
_CONTENT_LENGTH = re.compile(
    rb"\n(?i:content-length)[ \t]*:\s*([0-9]{1,18})[ \t\r]*$", re.MULTILINE
)
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}


class Message(NamedTuple):
    """The start line, header fields and body of a WARC record or an HTTP response."""

    first_line: str
    fields: Fields
    body: bytes

    @classmethod
    def parse(cls, content: bytes) -> "Message":
        """Parse a message leniently, unfolding headers and skipping header lines without a colon."""
        header, body, *_ = *_END_OF_HEAD.split(content, maxsplit=1), b""
        unfolded = _HEADER_CONTINUATION.sub(
            " ", header.decode("utf-8", "replace").replace("\r\n", "\n")
        )
        first_line, *lines = unfolded.split("\n")
        parts = [line.partition(":") for line in lines]
        fields = [
            (name.strip(), value.strip()) for name, colon, value in parts if colon
        ]
        return cls(first_line.strip(), fields, body)

    def by_name(self) -> dict[str, str]:
        """Map each lowercase header name to its first value."""
        return {name.lower(): value for name, value in reversed(self.fields)}

    def declared_length(self) -> int | None:
        """Return the Content-Length, or None if it is missing or invalid."""
        length = self.by_name().get("content-length", "")
        return int(length) if re.fullmatch("[0-9]{1,18}", length) else None


def record(fields: Fields, block: bytes) -> bytes:
    """Build a record, appending the block's digest and length to the header fields."""
    fields = [
        *fields,
        ("WARC-Block-Digest", digest(block)),
        ("Content-Length", str(len(block))),
    ]
    header = "\r\n".join(f"{name}: {value}" for name, value in fields)
    return b"WARC/1.1\r\n" + header.encode() + _EMPTY_LINE + block


def digest(content: bytes) -> str:
    """Return the conventional WARC labelled digest: Base32-encoded SHA-1."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def digest_matches(labelled_digest: str | None, content: bytes) -> bool | None:
    """Verify a hex or Base32 digest. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, expected = (
        (labelled_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, content).digest()
    if expected == actual.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def head(content: Column) -> Column:
    """Extract a record's version line and header fields as a string."""
    return F.substring_index(content.cast("string"), _EMPTY_LINE.decode(), 1)


def extract_field(header: Column, name: str) -> Column:
    """Extract a field's value from a record's :func:`head`, or null if it is missing or empty."""
    pattern = rf"\r\n(?i){re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.nullif(F.regexp_extract(header, pattern, 1), F.lit(""))


def block(content: Column) -> Column:
    """Extract a record's content block."""
    start = F.octet_length(head(content)) + len(_EMPTY_LINE) + 1
    return F.substring(content, start, F.length(content))


def write(
    records: DataFrame,
    output_dir: str,
    compression: str = "gzip",
    by: Sequence[str] = (),
) -> None:
    """Write WARC files to a new directory, partitioned by the ``by`` columns.

    ``gzip`` writes each record as a separate gzip member, so readers can seek to any record;
    ``none`` writes them uncompressed. Null records are dropped. Output goes through Spark's text
    writer, so failed tasks leave no partial files. ``_SUCCESS`` is written after all files are renamed.
    """
    non_null_records = records.dropna(subset="record").select("record", *by)
    if compression == "gzip":
        schema_ddl = non_null_records.schema.toNullable().toDDL()
        write_members(
            tasks.map_batches(non_null_records, _compress, schema_ddl), output_dir, by
        )
    elif compression == "none":
        _write_files(non_null_records, output_dir, by, _EMPTY_LINE, ".warc")
    else:
        raise ValueError("compression must be gzip or none")


def member(content: bytes) -> bytes:
    """Compress a record into a gzip member ending in a zero byte, as :func:`write_members` requires.

    The last byte is the most significant byte of the uncompressed size. It is nonzero from 16 MiB
    upwards, in which case an empty member is appended.
    """
    compressed = gzip.compress(content + _EMPTY_LINE, compresslevel=1, mtime=0)
    return compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed


def write_members(members: DataFrame, output_dir: str, by: Sequence[str] = ()) -> None:
    """Like :func:`write`, but for records already compressed with :func:`member`."""
    # The text writer requires a separator, so strip each member's final zero byte and use that.
    trimmed = F.substring("record", 1, F.length("record") - 1).alias("record")
    _write_files(members.select(trimmed, *by), output_dir, by, b"\0", ".warc.gz")


def _compress(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in tasks.slices(batch[0], tasks.CHUNK_BYTES):
            records, *partition_cols = batch[row_slice].columns
            members = pa.array(map(member, records.to_pylist()), pa.binary())
            yield pa.record_batch([members, *partition_cols], schema=schema)


def _write_files(
    records: DataFrame,
    output_dir: str,
    by: Sequence[str],
    separator: bytes,
    extension: str,
) -> None:
    writer = records.withColumn(
        "record", F.col("record").cast("string")
    ).write.partitionBy(*by)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.text(output_dir, compression="none", lineSep=separator.decode())
    output_location = storage.Location(records.sparkSession, output_dir)
    _rename_files(output_location, len(by), extension)
    (output_location / "_SUCCESS").write_text("")


def _rename_files(directory: storage.Location, depth: int, extension: str) -> None:
    for name in directory.names():
        if depth:
            _rename_files(directory / name, depth - 1, extension)
        elif name.endswith(".txt"):
            (directory / name).move_to(
                directory / (name.removesuffix(".txt") + extension)
            )


def read(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read WARC files, plain or gzipped per file or per record, into ``file`` and ``record`` columns.

    Files are streamed, so they can be any size. Truncated records are returned as is. A record is
    returned in two parts if it embeds another record exactly at an input split boundary of a plain file.
    """
    # Split on every possible record start, then use Content-Length to find the real boundaries.
    fragments = spark.read.text(
        paths, lineSep=(_EMPTY_LINE + _RECORD_PREFIX).decode()
    ).select(
        F.col("value").cast("binary"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    return tasks.map_batches(fragments, _read, "file string, record binary")


def _read(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in tasks.chunks(*batch.columns))
    rows = (row for chunk in chunks for row in zip(*chunk))
    buffer, buffered_bytes = [], 0
    for (file, _), split_rows in itertools.groupby(rows, lambda row: row[1:]):
        for content in _reassemble_records(fragment for fragment, *_ in split_rows):
            buffer.append((file, content))
            buffered_bytes += len(content)
            if buffered_bytes >= tasks.CHUNK_BYTES:
                yield tasks.to_batch(buffer, schema)
                buffer, buffered_bytes = [], 0
    yield tasks.to_batch(buffer, schema)


def _reassemble_records(fragments: Iterable[bytes]) -> Iterator[bytes]:
    fragments = iter(fragments)
    for fragment in fragments:
        parts = [
            (
                fragment
                if fragment.startswith(_RECORD_PREFIX)
                else _RECORD_PREFIX + fragment
            )
        ]
        remaining = _count_missing_bytes(parts[0])
        while remaining > 0 and (fragment := next(fragments, None)) is not None:
            parts.append(_EMPTY_LINE + _RECORD_PREFIX + fragment)
            remaining -= len(parts[-1])
        content = b"".join(parts)
        yield (
            content[:remaining]
            if remaining < 0 and content[remaining:].isspace()
            else content
        )


def _count_missing_bytes(fragment: bytes) -> int:
    """Return Content-Length minus the block bytes in a record's first fragment, or 0 if undeclared."""
    separator = _END_OF_HEAD.search(fragment)
    header_end, block_start = (
        separator.span() if separator else (len(fragment), len(fragment))
    )
    length_match = _CONTENT_LENGTH.search(fragment, 0, header_end)
    return block_start + int(length_match[1]) - len(fragment) if length_match else 0
