"""Cross-document line deduplication, to remove boilerplate such as menus, notices and signatures.

Only line hashes are sorted, not the text. The result is a small keep bitmap per document, which can
be persisted and applied the next time the text is read.

Text is split on line feeds, so a null or empty text has one empty line. Lines are compared after
trimming ASCII whitespace and lowercasing A to Z. All occurrences of a line are kept in the document
with the lowest id that contains it, and dropped from all other documents. Rows with the same id
count as one document; rows with a null id are excluded from deduplication.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.llm.corpus import pack_rows, row_key, sanitized_text, unpack_with_text
from dealtape.storage import materialize

MIN_CHARS = 10

# Use two 64-bit hashes, since a single one would have collisions across trillions of lines.
_HASH_COLUMNS = ("hash_1", "hash_2")


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = (
        docs.filter(F.isnotnull("doc_id"))
        .select(row_key(), F.split(sanitized_text(), "\n").alias("lines"))
        .select("row_key.*", F.posexplode("lines").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(string.whitespace)))
        .filter(F.length(F.left("line", F.lit(min_chars))) == min_chars)
        .withColumn(
            "line", F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    hashes = (F.xxhash64(F.lit(name), "line").alias(name) for name in _HASH_COLUMNS)
    return lines.select(*hashes, "number", "digest", "position")


def _flag_first_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add `is_first` to sorted rows, carrying only the last hash and its first id across batches."""
    prev_hash, prev_first_id = None, None
    for batch in filter(len, batches):
        hashes = np.column_stack([batch[name].to_numpy() for name in _HASH_COLUMNS])
        ids = batch["number"].to_numpy()
        is_run_start = np.append(True, (hashes[1:] != hashes[:-1]).any(axis=1))
        first_ids = ids[is_run_start]
        if hashes[0].tolist() == prev_hash:
            first_ids[0] = prev_first_id
        prev_hash = hashes[-1].tolist()
        prev_first_id = first_ids[-1]
        yield batch.append_column(
            "is_first", pa.array(ids == first_ids[np.cumsum(is_run_start) - 1])
        )


def _flag_first_occurrences(hashes: DataFrame) -> DataFrame:
    """Flag each line whose document has the lowest id for that hash within the partition."""
    schema = hashes.withColumn("is_first", F.lit(True)).schema
    sorted_hashes = hashes.sortWithinPartitions(*_HASH_COLUMNS, "number", "position")
    return sorted_hashes.mapInArrow(_flag_first_in_batches, schema)


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return `row_key`, `n_dropped` and `keep_bitmap` for every document with dropped lines.

    The bitmap has one bit per line and is run-length encoded: it starts at "keep" and lists the
    zero-based line numbers where the bit flips. Lines under `min_chars` code points are always kept.

    Each task deduplicates locally and shuffles only its first document for each hash. This limits
    skew: even a line found in a third of all documents reaches its range partition once per task.
    """
    flagged = materialize(
        _flag_first_occurrences(_line_hashes(docs, min_chars)), "line-hashes"
    )
    candidates = (
        flagged.filter("is_first").drop("is_first").repartitionByRange(*_HASH_COLUMNS)
    )
    dropped = flagged.unionByName(_flag_first_occurrences(candidates)).filter(
        "NOT is_first"
    )

    starts = F.col("positions")
    ends = F.transform(starts, lambda position: position + 1)
    flips = F.sort_array(
        F.concat(F.array_except(starts, ends), F.array_except(ends, starts))
    )
    return (
        dropped.groupBy(F.struct("number", "digest").alias("row_key"))
        .agg(F.collect_set("position").alias("positions"))
        .select(
            "row_key",
            F.size(starts).cast("bigint").alias("n_dropped"),
            flips.alias("keep_bitmap"),
        )
    )


def _kept_text(lines: Column, bitmap: Column) -> Column:
    run_starts = F.array_prepend(bitmap, 0)
    run_ends = F.array_append(bitmap, F.size(lines))
    run_lengths = F.zip_with(run_starts, run_ends, lambda start, end: end - start)
    mask = F.flatten(
        F.transform(run_lengths, lambda length, i: F.array_repeat(i % 2 == 0, length))
    )
    return F.concat_ws(
        "\n", F.zip_with(lines, mask, lambda line, keep: F.when(keep, line))
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row of `docs` as a `row` struct, with `n_lines`, `n_dropped` and `kept_text`."""
    lines = F.split(sanitized_text("row.text"), "\n")
    bitmap = F.col("keep_bitmap")
    kept_text = F.when(bitmap.isNull(), F.col("row.text")).otherwise(
        _kept_text(lines, bitmap)
    )
    return (
        pack_rows(docs, row_key())
        .join(bitmaps, "row_key", "left")
        .select(
            "row",
            F.size(lines).cast("bigint").alias("n_lines"),
            F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
            kept_text.alias("kept_text"),
        )
    )


def drop_duplicate_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove cross-document duplicate lines, keeping rows that end up empty. Null text stays null."""
    return unpack_with_text(
        apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars)), F.col("kept_text")
    )


def residual_passages(
    passages: DataFrame, min_words: int = 8, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return what remains of each `text` after `drop_duplicate_lines` if several documents quote it.

    A quotation's first and last lines merge with the surrounding text, so only its inner lines are
    dropped. Passages that are unchanged, or left with fewer than `min_words` words, are omitted.
    """
    inner_line_pattern = rf"(?d)\n[^\S\n]*+\S.{{{max(min_chars - 2, 0)},}}\S.*+(?=\n)"
    affected = passages.filter(F.col("text").rlike(inner_line_pattern))
    residuals = affected.withColumn(
        "text", F.regexp_replace("text", inner_line_pattern, "")
    )
    return residuals.filter(F.regexp_count("text", F.lit(r"\S+")) >= min_words)
