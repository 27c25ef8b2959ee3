"""Payload classification by declared type, and byte-level payload inspection.

Spark has no built-in function to decompress gzip or sum bytes, so `inspect_payload` does both in
one Arrow UDF. Only compressed and non-ASCII payloads are processed row by row; the rest are
vectorized and their text is not sent back to the JVM.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from dealtape.functions.fix import SOH, FRAMING_PATTERN
from dealtape.functions.stv import SIMPLE_MESSAGE_PATTERN
from dealtape.schemas import FIX, FIX_STREAM, STV, TRADE_STREAM, XML
from dealtape.session import register_pickle_by_value

register_pickle_by_value(__name__)

COMPRESSED_PREFIX = "COMP_"
GZIP_MAGIC = b"\x1f\x8b"
MAX_INFLATED_BYTES = 16 << 20

# Deflate's maximum ratio is 1032:1, which bounds a batch's decompressed size in advance.
_MAX_COMPRESSION_RATIO = 1032
_BATCH_BUDGET_BYTES = 256 << 20
_GZIP_SLICE_BYTES = 4096

_INSPECTION_SCHEMA = (
    "text string, plain_bytes bigint, fix_checksum int, ordinary_stv boolean"
)


def is_compressed(payload_type: Column) -> Column:
    """Return whether the untrimmed type starts with `COMPRESSED_PREFIX`; false for a null type."""
    return F.coalesce(payload_type.startswith(COMPRESSED_PREFIX), F.lit(False))


def classify_format(payload_type: Column) -> Column:
    """Return FIX or STV if the trimmed type ends in FIX or TXT; XML for other non-null types."""
    return (
        F.when(payload_type.rlike(r"FIX[\x00-\x20]*\z"), FIX)
        .when(payload_type.rlike(r"TXT[\x00-\x20]*\z"), STV)
        .when(payload_type.isNotNull(), XML)
    )


def stream_for_format(payload_format: Column) -> Column:
    return F.when(payload_format == FIX, FIX_STREAM).otherwise(TRADE_STREAM)


def content_type_for_format(payload_format: Column) -> Column:
    """Return the content type: RAW for STV, XML for XML and null for FIX."""
    return F.when(payload_format == STV, "RAW").when(payload_format == XML, "XML")


def _gunzip(data: bytes, limit: int) -> bytes | None:
    """Decompress all gzip members; return None if corrupt, truncated or over `limit` output bytes.

    Input is fed in chunks because zlib copies any unused data past the end of a member.
    """
    output_chunks, offset, decompressor = [], 0, None
    while offset < len(data):
        if decompressor is None or decompressor.eof:
            decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        chunk = data[offset : offset + _GZIP_SLICE_BYTES]
        try:
            output_chunks.append(decompressor.decompress(chunk, limit + 1))
        except zlib.error:
            return None
        limit -= len(output_chunks[-1])
        if limit < 0:
            return None
        offset += len(chunk) - len(decompressor.unused_data)
    return b"".join(output_chunks) if decompressor and decompressor.eof else None


def _scatter(values: pa.Array, mask: pa.Array) -> pa.Array:
    """Return an array with `values` at the positions where `mask` is true, and null elsewhere."""
    return pc.replace_with_mask(pa.nulls(len(mask), values.type), mask, values)


def _compute_checksums(messages: pa.LargeBinaryArray) -> pa.Array:
    """Sum the bytes before the last field of each well-framed FIX message, modulo 256."""
    if not len(messages):
        return pa.array([], pa.int32())
    _, offsets, data = messages.buffers()
    offsets = np.frombuffer(offsets, np.int64)[messages.offset :][: len(messages) + 1]
    data = np.frombuffer(data, np.uint8)[: offsets[-1]]
    field_starts = np.flatnonzero(data == ord(SOH)) + 1
    checksum_starts = field_starts[np.searchsorted(field_starts, offsets[1:]) - 1]
    spans = np.column_stack([offsets[:-1], checksum_starts]).ravel()
    return pa.array(np.add.reduceat(data, spans, dtype=np.uint8)[::2], pa.int32())


def _inspect_batch(
    raw: pa.LargeBinaryArray, compressed: pa.Array, limit: int
) -> pa.StructArray:
    non_ascii = pc.invert(pc.string_is_ascii(raw.view(pa.large_string())))
    needs_decoding = pc.or_(compressed, non_ascii).fill_null(False)
    to_decode = zip(
        raw.filter(needs_decoding).to_pylist(),
        compressed.filter(needs_decoding).to_pylist(),
    )
    decompressed = [
        _gunzip(data, limit) if is_gzip else data for data, is_gzip in to_decode
    ]
    decoded = [
        None if data is None else data.decode(errors="replace") for data in decompressed
    ]
    texts = pa.array(decoded, pa.string())
    sizes = pa.array(
        [None if data is None else len(data) for data in decompressed], pa.int64()
    )

    payloads = pc.replace_with_mask(raw, needs_decoding, texts.cast(pa.large_binary()))
    is_framed = pc.match_substring_regex(payloads, FRAMING_PATTERN).fill_null(False)
    result_fields = {
        "text": _scatter(texts, needs_decoding),
        "plain_bytes": pc.replace_with_mask(
            pc.binary_length(raw), needs_decoding, sizes
        ),
        "fix_checksum": _scatter(
            _compute_checksums(payloads.filter(is_framed)), is_framed
        ),
        "ordinary_stv": pc.match_substring_regex(payloads, SIMPLE_MESSAGE_PATTERN),
    }
    return pa.StructArray.from_arrays(list(result_fields.values()), list(result_fields))


def inspect_payload(
    raw: Column | str, compressed: Column | str, limit: int = MAX_INFLATED_BYTES
) -> Column:
    """Inspect each payload and return a struct with the following fields.

    text          the decoded payload; null if `raw` is uncompressed ASCII
    plain_bytes   the decompressed size; null if `raw` is null, invalid gzip or gzip over `limit`
    fix_checksum  the expected checksum; null unless the payload is well-framed FIX
    ordinary_stv  whether the payload is a simple, valid STV message (`SIMPLE_MESSAGE_PATTERN`)

    Add this column with `with_columns_evaluated_once`, or the optimizer duplicates the UDF call
    in every filter that references it.
    """

    def inspect_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for data, is_gzip in batches:
            data = data.cast(pa.large_binary())
            gzip_sizes = (
                pc.if_else(is_gzip, pc.binary_length(data), 0).fill_null(0).to_numpy()
            )
            worst_case_bytes = np.minimum(
                gzip_sizes * _MAX_COMPRESSION_RATIO, limit
            ).cumsum()
            _, starts = np.unique(
                worst_case_bytes // _BATCH_BUDGET_BYTES, return_index=True
            )
            for start, end in pairwise([*starts, len(data)]):
                yield _inspect_batch(data[start:end], is_gzip[start:end], limit)

    return F.arrow_udf(inspect_batches, _INSPECTION_SCHEMA)(raw, compressed)
