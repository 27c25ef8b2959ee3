"""Derive metadata and plain-text records from the response records of a WARC archive.

Each response produces a `metadata` record: a JSON document with its WARC and HTTP headers, digests,
title, meta tags and links. A response with readable text also produces a `conversion` record with
all its visible text. Both reference the response in WARC-Refers-To, and the metadata record
references the conversion in WARC-Concurrent-To. IDs and dates are derived deterministically from
the response, so reruns and task retries write identical bytes. There is no shuffle, and Python is
only used to decode and parse the payload.
"""

import codecs
import gzip
import io
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from dealtape.llm import warc
from dealtape.llm.html_text import BLOCK_TAGS, INVISIBLE_TAGS, LenientParser
from dealtape.operators.frames import with_columns_evaluated_once

MAX_INFLATED_BYTES = 64 << 20

# Maps each element that links to another resource to the attribute holding the URL.
_LINK_ATTRIBUTES = dict(
    a="href", area="href", link="href", iframe="src", img="src", script="src"
)
_TEXT_TYPE = re.compile(r"\s*(text/|application/xhtml|$)", re.IGNORECASE)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_GZIP_MAGIC = b"\x1f\x8b"
# Bytes that indicate binary data, per the MIME Sniffing standard.
_BINARY_BYTE = re.compile(rb"[\x00-\x08\x0b\x0e-\x1a\x1c-\x1f]")
# Browsers decode these charsets as their supersets, and pages rely on that.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "gb2312": "gb18030",
    "iso8859-1": "cp1252",
    "shift_jis": "cp932",
}
_CHUNK_HEADER = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]{1,15})[^\r\n]*(?:\r\n|\Z)")


def _string_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names]


_PAGE_TYPE = pa.struct(
    [
        *_string_fields("problem", "text", "title", "base"),
        ("metas", pa.list_(pa.struct(_string_fields("name", "content")))),
        ("links", pa.list_(pa.struct(_string_fields("element", "url")))),
    ]
)


class _PageParser(LenientParser):
    """Collects a page's visible text, title, meta tags and links without normalizing them."""

    def __init__(self):
        super().__init__()
        self.lines = [[]]
        self.title = []
        self.metas = []
        self.links = []
        self.base = None
        self.unseen: list[str] = []
        self.open = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self.lines.append([])
            return
        attributes = dict(attrs)
        if link_url := attributes.get(_LINK_ATTRIBUTES.get(tag)):
            self.links.append((tag, link_url))
        if tag in INVISIBLE_TAGS:
            self.unseen.append(tag)
            self.open[tag] += 1
        elif tag == "meta" and "content" in attributes:
            name = (
                attributes.get("name")
                or attributes.get("property")
                or attributes.get("http-equiv")
            )
            self.metas.append((name, attributes["content"]))
        elif tag == "base":
            self.base = self.base or attributes.get("href")

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.lines.append([])
        closed_tag = None
        while self.open[tag] and closed_tag != tag:
            closed_tag = self.unseen.pop()
            self.open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.lines[-1].append(data)
        elif self.unseen == ["title"]:
            self.title.append(data)


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, tolerating truncation.

    Some crawlers store the body already dechunked, in which case it is returned unchanged.
    """
    chunks, offset = [], 0
    while (header := _CHUNK_HEADER.match(body, offset)) and (
        size := int(header[1], 16)
    ):
        chunks.append(body[header.end() : header.end() + size])
        offset = header.end() + size
    return b"".join(chunks) if header or len(chunks) > 1 else body


def _decompress(body: bytes) -> bytes | None:
    """Decompress gzip (all members), zlib or raw deflate. Return None if corrupt or too large."""
    with suppress(EOFError, gzip.BadGzipFile, zlib.error):
        decompressed = gzip.GzipFile(fileobj=io.BytesIO(body)).read(
            MAX_INFLATED_BYTES + 1
        )
        return decompressed if len(decompressed) <= MAX_INFLATED_BYTES else None
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(body, MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        is_complete = decompressor.eof and not decompressor.unused_data.startswith(
            _GZIP_MAGIC
        )
        return decompressed if is_complete else None
    return None


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode using the BOM, else the header charset, else the page's charset, else UTF-8."""
    bom_charsets = {
        codecs.BOM_UTF8: "utf-8-sig",
        codecs.BOM_LE: "utf-16",
        codecs.BOM_BE: "utf-16",
    }
    charsets = [
        charset for bom, charset in bom_charsets.items() if body.startswith(bom)
    ]
    charsets += _CHARSET.findall(content_type) or _CHARSET.findall(
        body[:1024].decode("latin-1")
    )
    for charset in charsets:
        try:
            codec = codecs.lookup(charset).name
            # Some codecs can produce lone surrogates, which are invalid in UTF-8.
            text = body.decode(_CHARSET_SUPERSETS.get(codec, codec), "replace")
            return text.encode(errors="replace").decode()
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")


def _parse_payload(
    body: bytes, content_type: str, transfer: str, coding: str, url: str
) -> dict:
    if not _TEXT_TYPE.match(content_type):
        return {"problem": "not_text"}
    if "chunked" in transfer.lower():
        body = _decode_chunked(body)
    # Some crawlers store the payload decompressed but keep the original Content-Encoding header.
    is_compressed = coding.lower() not in ("", "identity") and _BINARY_BYTE.search(
        body, 0, 1024
    )
    if is_compressed and (body := _decompress(body)) is None:
        return {"problem": "undecodable"}
    text = _decode_text(body, content_type)
    if content_type and "html" not in content_type.lower():
        return {"text": text}
    page = _PageParser().read(text)
    title, *lines = (
        " ".join("".join(fragments).split()) for fragments in (page.title, *page.lines)
    )
    try:
        base_url = urljoin(url, page.base)
    except ValueError:
        base_url = url
    metadata = {
        "title": title,
        "base": base_url or None,
        "metas": page.metas,
        "links": page.links,
    }
    return {"text": "\n".join(filter(None, lines)), **metadata}


def _page_column() -> Column:
    @F.arrow_udf(from_arrow_type(_PAGE_TYPE))
    def parse_payloads(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pages = (
            _parse_payload(**response.as_py())
            for batch in batches
            for response in batch
        )
        for page_batch in warc.batch_by_size(
            pages, size_of=lambda page: len(page.get("text", ""))
        ):
            yield pa.array(page_batch, _PAGE_TYPE)

    headers = {
        "content_type": warc.field(F.col("http_head"), "Content-Type"),
        "transfer": warc.field(F.col("http_head"), "Transfer-Encoding"),
        "coding": warc.field(F.col("http_head"), "Content-Encoding"),
        "url": F.col("target_uri"),
    }
    header_columns = (
        F.coalesce(value, F.lit("")).alias(name) for name, value in headers.items()
    )
    return parse_payloads(F.struct(F.col("payload").alias("body"), *header_columns))


def _parse_responses(records: DataFrame) -> DataFrame:
    """Filter to response records and parse them into headers, payload and computed digests."""
    record = F.col("record")
    head = F.col("head")
    block = F.col("block")
    df = records.select(record.cast("binary").alias("record"))
    df = with_columns_evaluated_once(df, {"head": warc.extract_head(record)})
    df = df.where(
        head.startswith("WARC/") & warc.field(head, "WARC-Type").ilike("response")
    )
    length = warc.field(head, "Content-Length").try_cast("int")
    body = warc.extract_body(record, head)
    df = with_columns_evaluated_once(
        df,
        {
            "head": warc.unfold_headers(head),
            "declared_length": length,
            "block": F.when(length >= 0, F.substr(body, F.lit(1), length)).otherwise(
                body
            ),
        },
    )
    is_http = F.startswith(block, F.lit(b"HTTP/"))
    df = with_columns_evaluated_once(
        df.drop("record"), {"http_head": F.when(is_http, warc.extract_head(block))}
    )
    payload = F.coalesce(warc.extract_body(block, F.col("http_head")), block)
    return with_columns_evaluated_once(
        df,
        {
            "refers_to": warc.field(head, "WARC-Record-ID"),
            "target_uri": warc.field(head, "WARC-Target-URI"),
            "date": warc.field(head, "WARC-Date"),
            "declared_block": warc.field(head, "WARC-Block-Digest"),
            "declared_payload": warc.field(head, "WARC-Payload-Digest"),
            "http_head": warc.unfold_headers(F.col("http_head")),
            "payload": payload,
            "payload_length": F.octet_length(payload),
            "has_its_length": F.equal_null("declared_length", F.octet_length(block)),
            "block_sha1": F.sha1(block),
            "payload_sha1": F.sha1(payload),
        },
    )


def _provenance_columns() -> dict[str, Column]:
    """Build the integrity flag, source digests (declared, else computed) and derived record IDs."""
    columns = {"source_intact": F.col("has_its_length")}
    for part in ("block", "payload"):
        declared = F.col(f"declared_{part}")
        sha1 = F.col(f"{part}_sha1")
        computed = warc.format_warc_digest(sha1)
        digest_matches = F.lower(declared).isin(
            F.lower(computed), F.concat(F.lit("sha1:"), sha1)
        )
        columns["source_intact"] &= F.when(
            declared.ilike("sha1:%"), digest_matches
        ).otherwise(True)
        columns[f"source_{part}_digest"] = F.coalesce(declared, computed)
    for warc_type in ("metadata", "conversion"):
        record_key = F.concat_ws(
            " ", F.lit(warc_type), "refers_to", "target_uri", "date", "block_sha1"
        )
        columns[f"{warc_type}_id"] = warc.make_record_id(record_key)
    return columns


def _metadata_json() -> Column:
    status = F.regexp_extract("http_head", r"^HTTP/\S+ (\d{3})", 1).try_cast("int")
    page_fields = (
        F.col("page")[name].alias(name) for name in _PAGE_TYPE.names if name != "text"
    )
    return F.to_json(
        F.struct(
            warc.fields(F.col("head")).alias("warc_headers"),
            status.alias("http_status"),
            warc.fields(F.col("http_head")).alias("http_headers"),
            F.col("source_block_digest").alias("block_digest"),
            F.col("source_payload_digest").alias("payload_digest"),
            "payload_length",
            F.col("source_intact").alias("intact"),
            *page_fields,
        )
    )


def derive_records(records: DataFrame) -> DataFrame:
    """Return one row per record derived from the responses in the `record` column.

    Each row has the serialized new `record`, its `warc_type`, `record_id`, `refers_to`,
    `concurrent_to`, `target_uri`, `date` and `block_digest`, and the response's two digests.

    Null, non-WARC and non-response records are skipped, and other columns are ignored. Duplicate
    responses produce duplicate records. A response with a length or SHA-1 mismatch is converted
    as is, with `source_intact` set to false. Missing headers are null and omitted from the record.
    An empty page produces an empty conversion. A payload that is not text, or can't be decompressed
    within MAX_INFLATED_BYTES, produces only the metadata record, with the reason in `problem`.
    """
    responses_df = with_columns_evaluated_once(
        _parse_responses(records), _provenance_columns()
    ).withColumn("page", _page_column())
    text = F.col("page.text")

    def build_record_struct(
        warc_type: str, content_type: str, block: Column, concurrent_to: Column
    ) -> Column:
        return F.struct(
            F.lit(warc_type).alias("warc_type"),
            F.col(f"{warc_type}_id").alias("record_id"),
            concurrent_to.cast("string").alias("concurrent_to"),
            F.lit(content_type).alias("content_type"),
            block.cast("binary").alias("block"),
        )

    conversion_id = F.when(text.isNotNull(), F.col("conversion_id"))
    record_structs = F.array(
        build_record_struct(
            "metadata", "application/json", _metadata_json(), conversion_id
        ),
        build_record_struct(
            "conversion", "text/plain; charset=utf-8", text, F.lit(None)
        ),
    )
    source_columns = ["refers_to", "target_uri", "date"]
    integrity_columns = [
        "source_block_digest",
        "source_payload_digest",
        "source_intact",
    ]
    df = responses_df.select(
        *source_columns, *integrity_columns, F.inline(record_structs)
    ).where(F.isnotnull("block"))
    df = with_columns_evaluated_once(df, {"sha1": F.sha1("block")})
    df = with_columns_evaluated_once(
        df, {"block_digest": warc.format_warc_digest(F.col("sha1"))}
    )
    headers = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "date",
        "WARC-Target-URI": "target_uri",
        "WARC-Refers-To": "refers_to",
        "WARC-Concurrent-To": "concurrent_to",
        "WARC-Block-Digest": "block_digest",
        "Source-Block-Digest": "source_block_digest",
        "Source-Payload-Digest": "source_payload_digest",
        "Content-Type": "content_type",
    }
    record = warc.make_record(
        {name: F.col(column) for name, column in headers.items()}, F.col("block")
    )
    derived_columns = ["warc_type", "record_id", "concurrent_to", "block_digest"]
    return df.select(
        *derived_columns, *source_columns, *integrity_columns, record.alias("record")
    )


def derive_archives(spark: SparkSession, source: str, output: str) -> None:
    """Read a WARC directory and write metadata and text archives, partitioned by `warc_type`."""
    derived_df = derive_records(warc.read_warc(spark, source))
    warc.write_warc(derived_df, output, partition_by=["warc_type"])
