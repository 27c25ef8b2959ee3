"""Detect near duplicates with SimHash by joining on deletion variants of fingerprint segments.

Fingerprints are split into k // 2 + 1 segments. If two fingerprints are within Hamming distance k,
at least one segment differs in at most one bit. That segment either matches exactly or matches once
the bit is replaced by a wildcard, so an equi-join on these variants finds every near-duplicate pair
(Zhang et al., HmSearch, 2013).

Exact duplicates share a fingerprint, which is searched only once. Fingerprints that share a segment
are grouped into tiles of bounded size before the join. At k = 4, one tile holds all the chance
collisions on a segment in a corpus of 30 billion documents, so the join scales linearly up to that
size. Joined tiles are verified without an all-pairs comparison and emit only the edges needed to
preserve connectivity.
"""

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealtape.llm.corpus import pack_rows, row_key, salted_join, sanitized_text
from dealtape.llm.words import concat_ranges, chunk_by_size, mix64
from dealtape.operators.frames import skew_safe_join
from dealtape.operators.graphs import connected_components, find_local_components
from dealtape.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
TILE_FINGERPRINTS = 1 << 14

_SHINGLE_BATCH_SIZE = 1 << 15
_MEMBER_BATCH_SIZE = 1 << 16
_PAIRS_AT_ONCE = 1 << 19
_NO_WILDCARD = -1


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    digests = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash as a bigint: the bits set in over half its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint zero.
    """

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        hashes = b"".join(
            _simhash(value.as_py() or b"", shingle_words) for value in texts
        )
        return pa.array(np.frombuffer(hashes, ">i8").astype(np.int64))

    return simhash_udf(text.cast("binary"))


def _build_tiles(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Group fingerprints into tiles whose `members` share a `value` in bits `low` to `high`."""
    n_segments = max_distance // 2 + 1
    bounds = pairwise(64 * segment // n_segments for segment in range(n_segments + 1))
    spans_sql = ", ".join(
        f"named_struct('low', {low}, 'high', {end - 1})" for low, end in bounds
    )
    segment_key = ["low", "high", "value"]
    segments = fingerprints.selectExpr(
        "fingerprint", f"inline(array({spans_sql}))"
    ).withColumn(
        "value",
        F.expr(
            "shiftrightunsigned(shiftleft(fingerprint, 63 - high), 63 - high + low)"
        ),
    )
    n_tiles = F.ceil(F.count("*") / TILE_FINGERPRINTS).alias("tiles")
    hot_segments = materialize(
        segments.groupBy(*segment_key).agg(n_tiles).filter("tiles > 1"),
        "crowded-segments",
    )
    return (
        skew_safe_join(segments, hot_segments, segment_key)
        .groupBy(
            *segment_key,
            F.expr("pmod(xxhash64(fingerprint), coalesce(tiles, 1)) AS tile"),
        )
        .agg(
            F.collect_list("fingerprint").alias("members"),
            F.bit_and("fingerprint").alias("set_in_all"),
            F.bit_or("fingerprint").alias("set_in_any"),
        )
    )


def _expand_wildcard_variants(tiles: DataFrame, masked_bit: int) -> DataFrame:
    """Explode each tile into its exact value and a wildcard variant per bit equal to `masked_bit`."""
    return (
        tiles.withColumn(
            "wildcard", F.expr(f"explode(sequence({_NO_WILDCARD}, high - low))")
        )
        .withColumn(
            "mask",
            F.expr(f"if(wildcard = {_NO_WILDCARD}, 0L, shiftleft(1L, wildcard))"),
        )
        .filter(f"value & mask = mask * {masked_bit}")
        .withColumn("variant", F.expr("value & ~mask"))
    )


def _iter_matching_indices(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of equal values in two arrays, in chunks of bounded size."""
    order = right.argsort()
    starts, ends = (right[order].searchsorted(left, side) for side in ("left", "right"))
    counts = ends - starts
    for chunk in chunk_by_size(counts, _PAIRS_AT_ONCE):
        left_indices = np.arange(chunk.start, chunk.stop).repeat(counts[chunk])
        yield left_indices, order[concat_ranges(starts[chunk], counts[chunk])]


def _find_spanning_edges(
    tile_pairs: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    """Return spanning edges that connect the near-duplicate fingerprints of each tile pair.

    Bits are assigned round-robin to `max_distance + 1` bands. By the pigeonhole principle, near
    duplicates match exactly on at least one band, so the Hamming distance is computed only for
    fingerprints that share a band.
    """
    left, right = (
        tiles.flatten().to_numpy().view(np.uint64) for tiles in tile_pairs.columns
    )
    pair_indices = (
        pc.list_parent_indices(tiles).to_numpy() for tiles in tile_pairs.columns
    )
    left_pair_hash, right_pair_hash = (
        mix64(indices.view(np.uint64)) for indices in pair_indices
    )
    roots = np.arange(len(left) + len(right))
    n_bands = max_distance + 1
    for band in range(n_bands):
        band_mask = sum(1 << bit for bit in range(band, 64, n_bands))
        for i, j in _iter_matching_indices(
            left_pair_hash ^ (left & band_mask), right_pair_hash ^ (right & band_mask)
        ):
            is_close = np.bitwise_count(left[i] ^ right[j]) <= max_distance
            endpoints = roots[i[is_close]], roots[len(left) + j[is_close]]
            roots = find_local_components(*endpoints, len(roots))[roots]
    nodes = np.concatenate([left, right]).view(np.int64)
    is_edge = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[is_edge], "b": nodes[roots[is_edge]]})


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values.

    They give the same connected components as the full set of pairs within `max_distance`.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            member_counts = sum(
                tiles.value_lengths().to_numpy() for tiles in batch.columns
            )
            for chunk in chunk_by_size(member_counts, _MEMBER_BATCH_SIZE):
                yield _find_spanning_edges(batch[chunk], max_distance)

    tiles = materialize(_build_tiles(fingerprints, max_distance), "segment-tiles")
    # The exact Hamming distance for two single-fingerprint tiles, and a lower bound for larger ones.
    distance_lower_bound = (
        "bit_count((l.set_in_all & ~r.set_in_any) | (r.set_in_all & ~l.set_in_any))"
    )
    has_distinct_members = "l.set_in_all & r.set_in_all != l.set_in_any | r.set_in_any"
    candidates = (
        _expand_wildcard_variants(tiles, 0)
        .alias("l")
        .join(
            _expand_wildcard_variants(tiles, 1).alias("r"),
            ["low", "wildcard", "variant"],
        )
        .filter(f"wildcard != {_NO_WILDCARD} OR l.tile <= r.tile")
        .filter(f"{has_distinct_members} AND {distance_lower_bound} <= {max_distance}")
        .selectExpr("l.members AS left", "r.members AS right")
    )
    return candidates.repartition("left", "right").mapInArrow(
        verify_candidates, "a bigint, b bigint"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint(sanitized_text(), shingle_words).alias("fingerprint")
    return materialize(
        docs.select("doc_id", row_key(), fingerprint_col), "fingerprints"
    )


def _label_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its `first` row and connected component `label`."""
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    )
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(first_row.alias("first")),
        "distinct-prints",
    )
    nodes = distinct_df.withColumnRenamed("fingerprint", "node")
    components = connected_components(
        nodes, build_fingerprint_edges(distinct_df, max_distance)
    )
    return components.withColumnRenamed("node", "fingerprint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the group's smallest id) for every row.

    Null, empty and blank texts have fingerprint zero and are grouped like any other. Rows with a
    null id are grouped too; `component_id` is null if all ids in a group are null. Duplicate rows
    are preserved.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    components = materialize(
        _label_components(fingerprints, max_distance), "components"
    )
    component_ids = components.groupBy("label").agg(
        F.min("first.doc_id").alias("component_id")
    )
    component_lookup = salted_join(
        components.drop("first"), component_ids, ["label"], spread_by="fingerprint"
    )
    grouped = salted_join(
        fingerprints, component_lookup, ["fingerprint"], spread_by="row_key"
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group, once even if it is duplicated."""
    components = _label_components(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    canonical_keys = components.groupBy("label").agg(
        F.min("first")["row_key"].alias("row_key")
    )
    dedup_window = Window.partitionBy("row_key").orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    return (
        pack_rows(docs, row_key())
        .join(canonical_keys, "row_key", "left_semi")
        .withColumn("place", F.row_number().over(dedup_window))
        .filter("place = 1")
        .select("row.*")
    )
