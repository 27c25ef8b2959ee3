"""Read, write, parse and build WARC records (ISO 28500) as DataFrame rows.

A `record` is a binary column holding the version line, headers, a blank line and the content
block. It excludes the two line breaks that terminate a record in a file.
"""

import re
import string
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtape.operators.frames import with_columns_evaluated_once

BLANK_LINE = "\r\n\r\n"

_VERSION_PREFIX = "WARC/1."
_BATCH_BYTES, _BATCH_ITEMS = 8 << 20, 1000
_HEADER_FIELD_PATTERN = r"(?md)^([^:\s]+):[ \t]*([^\r\n]*)"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^Content-Length:[ \t]*(\d{1,18})")


def batch_by_size(items: Iterator, size_of: Callable[..., int] = len) -> Iterator[list]:
    """Group items into batches of a few megabytes when their sizes are not known in advance."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_of(item)
        if batch_bytes >= _BATCH_BYTES or len(batch) >= _BATCH_ITEMS:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _reassemble_records(
    fragments: Iterator[bytes], max_record_bytes: int
) -> Iterator[bytes]:
    """Rejoin records that were split because their content block contains a record delimiter.

    Fragments are joined only if they add up to the declared Content-Length, so a truncated record
    or one with an incorrect length never consumes the records that follow it.
    """
    buffer: list[bytes] = []
    separator = BLANK_LINE.encode()
    while buffer or (buffer := list(islice(fragments, 1))):
        head = buffer[0].partition(separator)[0]
        length_match = _CONTENT_LENGTH_PATTERN.search(head)
        expected_size = (
            len(head) + len(separator) + int(length_match[1])
            if length_match
            else len(buffer[0])
        )
        consumed, size = 1, len(buffer[0])
        while size < expected_size <= max_record_bytes:
            if consumed == len(buffer):
                if (fragment := next(fragments, None)) is None:
                    break
                buffer.append(fragment)
            consumed, size = consumed + 1, size + len(separator) + len(buffer[consumed])
        joined = separator.join(buffer[:consumed])
        size_matches = size >= expected_size and not joined[expected_size:].strip(
            b"\r\n"
        )
        yield joined[:expected_size] if size_matches else buffer[0]
        del buffer[: consumed if size_matches else 1]


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Read the plain or gzipped WARC files at `path` into a `record` column.

    Files are streamed, and uncompressed files are split across tasks. A record that contains nested
    records is returned in fragments if it exceeds `max_record_bytes` or crosses a split boundary.
    """

    def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = _VERSION_PREFIX.encode()
        raw_fragments = (value.as_py() for batch in batches for value in batch["piece"])
        fragments = (
            raw if raw.startswith(prefix) else prefix + raw for raw in raw_fragments
        )
        for records in batch_by_size(_reassemble_records(fragments, max_record_bytes)):
            yield pa.record_batch({"record": pa.array(records, pa.binary())})

    fragments_df = spark.read.text(path, lineSep=BLANK_LINE + _VERSION_PREFIX)
    return fragments_df.select(F.col("value").cast("binary").alias("piece")).mapInArrow(
        parse_records, "record binary"
    )


def write_warc(
    records: DataFrame,
    path: str,
    compression: str = "gzip",
    partition_by: Sequence[str] = (),
) -> None:
    """Write the `record` column to a new directory, one file per partition.

    Compression applies per file, not per record. With `partition_by`, the output is partitioned
    into subdirectories by those columns. Null records are skipped.
    """
    text_df = with_columns_evaluated_once(
        records, {"record": F.col("record").cast("string")}
    )
    writer = text_df.filter(F.isnotnull("record")).select(*partition_by, "record").write
    writer.partitionBy(*partition_by).text(
        path, compression=compression, lineSep=BLANK_LINE
    )


def extract_head(message: Column) -> Column:
    """Extract the header section of a WARC record or HTTP message, without validating UTF-8.

    The result ends just before the line feed that precedes the first blank line. Bare LF line
    endings are also accepted, because some servers use them.
    """
    return F.substring_index(
        F.substring_index(message.cast("string"), "\n\r\n", 1), "\n\n", 1
    )


def extract_body(message: Column, head: Column) -> Column:
    """Extract the bytes after the blank line that follows `head`."""
    blank_line_pos = F.octet_length(head) + 2
    is_crlf = F.substr(message, blank_line_pos, F.lit(1)) == F.lit(b"\r")
    return F.substr(message, blank_line_pos + F.when(is_crlf, 2).otherwise(1))


def unfold_headers(head: Column) -> Column:
    """Convert a header section to valid UTF-8 and unfold its continuation lines."""
    return F.regexp_replace(F.make_valid_utf8(head), r"\r?\n[ \t]+", " ")


def field(head: Column, name: str) -> Column:
    """Return the first value of header `name` (case-insensitive), or null if missing or empty."""
    value = F.regexp_extract(head, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.rtrim(value), F.lit(""))


def fields(head: Column) -> Column:
    """Return all headers in order as `name` and `value` structs, including repeated names."""
    names, values = (
        F.regexp_extract_all(head, F.lit(_HEADER_FIELD_PATTERN), group)
        for group in (1, 2)
    )
    return F.arrays_zip(names, values).cast(
        "array<struct<name: string, value: string>>"
    )


def format_warc_digest(sha1: Column) -> Column:
    """Format a hexadecimal SHA-1 as a WARC digest: "sha1:" followed by 32 Base32 digits."""
    hex_chunks = (F.substring(sha1, start, 10) for start in range(1, 40, 10))
    digits = F.concat(*(F.lpad(F.conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks))
    conv_alphabet = string.digits + string.ascii_uppercase[:22]
    base32_alphabet = string.ascii_uppercase + "234567"
    return F.concat(F.lit("sha1:"), F.translate(digits, conv_alphabet, base32_alphabet))


def make_record_id(name: Column) -> Column:
    """Build a deterministic record ID: the version 5 UUID of `name` in the URL namespace."""
    sha1 = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(F.substring(sha1, 17, 1), "0123456789abcdef", "89ab" * 4)
    parts = [
        F.substring(sha1, *span)
        for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    ]
    return F.format_string(
        "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
    )


def make_record(headers: Mapping[str, Column], block: Column) -> Column:
    """A record with these headers and its Content-Length.

    Headers that are null are left out, and line breaks within a value become spaces.
    """
    all_headers = {**headers, "Content-Length": F.octet_length(block).cast("string")}
    lines = (
        F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]", " "))
        for name, value in all_headers.items()
    )
    head = F.concat(
        F.concat_ws("\r\n", F.lit(f"{_VERSION_PREFIX}1"), *lines), F.lit(BLANK_LINE)
    )
    return F.concat(head.cast("binary"), block.cast("binary"))
