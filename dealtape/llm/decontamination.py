"""Benchmark decontamination: find exact and near-duplicate benchmark items in documents.

A passage matches an item if their word-level edit distance is at most `max_edit_rate` times the
item's word count. Case, punctuation and whitespace are ignored.

Items are grouped by length. For each group, sliding windows of that size over each document are
embedded and hashed (see `cgk`), and every collision with an item is verified by edit distance. As
a result there are no false positives, exact copies are always found, and copies at the maximum
distance are found with probability `recall`. A window is pruned before embedding if too few of its
bigrams occur in the benchmark for a match to start there.

The benchmark is broadcast in blocks of bounded size, and the corpus is never shuffled. Items and
documents with no words never match. Duplicate rows and rows with a null id get no special handling.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.llm.cgk import (
    HashFamily,
    hashes_to_symbols,
    find_best_match_end,
    calibrate_hash_family,
)
from dealtape.llm.corpus import broadcast, sanitized_text
from dealtape.llm.words import (
    TokenizedWords,
    tokenize_words,
    chunk_texts,
    concat_ranges,
)
from dealtape.operators import ordered
from dealtape.storage import materialize

# Longer items are indexed in segments. By the pigeonhole principle, at least one segment has no
# more than its proportional share of the edits.
MAX_WINDOW_WORDS = 64
# Items up to this length are indexed whole, since edits would leave too little of a shorter window.
_SHORT_ITEM_WORDS = 14

# Minimum item length used for block sizing, since signatures take the same memory for short items.
_MIN_ITEM_CHARS = 200
# Padding after each text, since a shortened copy at the very end would not fill a window.
_PADDING_WORDS = MAX_WINDOW_WORDS
_MATCHES_SCHEMA = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, distance: bigint>>"
)
_MATCH_FIELDS = [(name, pa.int64()) for name in ("item_id", "start", "end", "distance")]


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: match threshold, target recall and benchmark block size per task."""

    max_edit_rate: float = 0.2
    recall: float = 0.95
    block_chars: int = 4_000_000
    skip_hopeless_windows: bool = True
    seed: int = 0

    def edits(self, word_count: int) -> int:
        return int(self.max_edit_rate * word_count + 1e-9)


class _BloomFilter:
    """A single-hash Bloom filter with a false positive rate of at most about 1 / `spread`."""

    def __init__(self, hashes: np.ndarray, spread: int = 128):
        index_bits = (spread * (len(hashes) + 1)).bit_length()
        self.shift = 64 - index_bits
        self.bytes = np.zeros(1 << (index_bits - 3), np.uint8)
        np.bitwise_or.at(self.bytes, *self._places(hashes))

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit_indices = (hashes >> self.shift).view(np.int64)
        return bit_indices >> 3, 1 << (bit_indices.astype(np.uint8) & 7)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        byte_indices, bit_masks = self._places(hashes)
        return self.bytes.take(byte_indices) & bit_masks != 0


def _bigram_hashes(words: TokenizedWords) -> np.ndarray:
    return words.hashes[:-1] * 3 + words.hashes[1:]


def _window_size(segment_length: int) -> int:
    """Round a segment length down to its group's window size, which is less than 20% smaller."""
    size = min(segment_length, _SHORT_ITEM_WORDS)
    while (next_size := size + size // 4 + 1) <= segment_length:
        size = next_size
    return size


class _WindowSizeIndex:
    """LSH tables for the item segments that share one window size."""

    def __init__(
        self,
        family: HashFamily,
        max_edits: int,
        symbols: np.ndarray,
        starts: np.ndarray,
    ):
        self.family, self.starts = family, starts
        # Each edit changes at most two of a window's bigrams.
        self.least_known_pairs = family.size - 1 - 2 * max_edits
        signatures = np.hstack(
            [batch for _, batch in self._signatures(symbols, starts)]
        ).ravel()
        order = signatures.argsort()
        self.signatures = signatures[order]
        self.pieces = (order % len(starts)).astype(np.int32)
        self.present = _BloomFilter(signatures, spread=32)

    def _signatures(self, symbols: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
        windows = sliding_window_view(symbols, self.family.size)
        batch_size = self.family.windows_at_once
        for offset in range(0, len(starts), batch_size):
            batch_starts = starts[offset : offset + batch_size]
            yield batch_starts, self.family.signatures(windows[batch_starts])

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the start offsets of each (window, segment) pair that shares a signature."""
        for batch_starts, signatures in self._signatures(symbols, starts):
            tables, windows = np.nonzero(self.present.may_hold(signatures))
            query_signatures = signatures[tables, windows]
            lower_bounds = self.signatures.searchsorted(query_signatures)
            counts = (
                self.signatures.searchsorted(query_signatures, "right") - lower_bounds
            )
            segments = self.pieces[concat_ranges(lower_bounds, counts)]
            pairs = np.unique(
                batch_starts[windows].repeat(counts) * len(self.starts) + segments
            )
            window_starts, segments = np.divmod(pairs, len(self.starts))
            yield from zip(window_starts.tolist(), self.starts[segments].tolist())


class BenchmarkIndex:
    """A search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, search: SearchConfig):
        self.search = search
        self.item_ids = items["item_id"].to_pylist()
        words = tokenize_words(items["text"].combine_chunks())
        self.hashes = words.hashes
        self.owners = words.owners
        self.bounds = words.owners.searchsorted(np.arange(len(items) + 1)).tolist()
        self.known_pairs = _BloomFilter(_bigram_hashes(words))

        starts_by_size = defaultdict(list)
        max_edits_by_size = defaultdict(int)
        for item_start, length in zip(self.bounds, np.diff(self.bounds).tolist()):
            if num_segments := -(-length // MAX_WINDOW_WORDS):
                size = _window_size(length // num_segments)
                starts_by_size[size] += [
                    item_start + i * (length // num_segments)
                    for i in range(num_segments)
                ]
                max_edits_by_size[size] = max(
                    max_edits_by_size[size], search.edits(length) // num_segments
                )
        # Calibrate for the worst case, where all of a segment's edits fall within its window.
        self.groups = [
            _WindowSizeIndex(
                calibrate_hash_family(
                    size, max_edits_by_size[size], search.recall, search.seed
                ),
                max_edits_by_size[size],
                hashes_to_symbols(words.hashes),
                np.array(starts_by_size[size]),
            )
            for size in starts_by_size
        ]

    def _candidates(self, words: TokenizedWords) -> dict[tuple[int, int], set[int]]:
        """Map each colliding (text, item) pair to the word offsets where the item may start."""
        symbols = hashes_to_symbols(words.hashes)
        candidates = defaultdict(set)
        cumulative_hits = np.zeros(len(symbols), np.int32)
        np.cumsum(
            self.known_pairs.may_hold(_bigram_hashes(words)), out=cumulative_hits[1:]
        )
        for group in (
            group for group in self.groups if group.family.size <= len(symbols)
        ):
            num_bigrams = group.family.size - 1
            min_hits = (
                group.least_known_pairs if self.search.skip_hopeless_windows else 0
            )
            starts = np.flatnonzero(
                cumulative_hits[num_bigrams:]
                - cumulative_hits[: len(cumulative_hits) - num_bigrams]
                >= min_hits
            )
            for window_start, segment_start in group.collisions(symbols, starts):
                item_index = int(self.owners[segment_start])
                candidates[int(words.owners[window_start]), item_index].add(
                    window_start - (segment_start - self.bounds[item_index])
                )
        return candidates

    def _closest(
        self, item_index: int, hashes: np.ndarray, candidate_starts: list[int]
    ) -> tuple | None:
        """Return (distance, start, end) of the best match near the sorted candidates, or None."""
        pattern = self.hashes[
            self.bounds[item_index] : self.bounds[item_index + 1]
        ].tolist()
        max_edits = self.search.edits(len(pattern))
        margin = max_edits + min(len(pattern), MAX_WINDOW_WORDS) // 2
        search_ranges: list[list[int]] = []
        for candidate_start in candidate_starts:
            if not search_ranges or candidate_start - margin > search_ranges[-1][1]:
                search_ranges.append([max(candidate_start - margin, 0), 0])
            search_ranges[-1][1] = candidate_start + len(pattern) + margin
        range_matches = [
            (*find_best_match_end(pattern, hashes[lo:hi].tolist()), lo)
            for lo, hi in search_ranges
        ]
        distance, end = min(
            (distance, offset + end) for distance, end, offset in range_matches
        )
        if distance > max_edits:
            return None
        reversed_hashes = hashes[max(end - len(pattern) - max_edits, 0) : end][
            ::-1
        ].tolist()
        return (
            distance,
            end - find_best_match_end(pattern[::-1], reversed_hashes)[1],
            end,
        )

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text, return (item id, start, end, distance) of the best match per item."""
        words = tokenize_words(texts)
        bounds = words.owners.searchsorted(np.arange(len(texts) + 1)).tolist()
        padded_words = _pad_texts(words, bounds)
        results: list[list[tuple]] = [[] for _ in texts]
        for (text_index, item_index), padded_starts in self._candidates(
            padded_words
        ).items():
            text_start, end = bounds[text_index : text_index + 2]
            candidate_starts = sorted(
                offset - text_start - text_index * _PADDING_WORDS
                for offset in padded_starts
            )
            if best_match := self._closest(
                item_index, words.hashes[text_start:end], candidate_starts
            ):
                distance, start, end = best_match
                span = int(words.starts[text_start + start]), int(
                    words.ends[text_start + end - 1]
                )
                results[text_index].append((self.item_ids[item_index], *span, distance))
        return results


def _pad_texts(words: TokenizedWords, bounds: list[int]) -> TokenizedWords:
    """Append padding words to each text so that no window spans two texts."""
    insert_positions = np.repeat(bounds[1:], _PADDING_WORDS).astype(np.intp)
    text_indices = np.arange(len(bounds) - 1).repeat(np.diff(bounds) + _PADDING_WORDS)
    return words._replace(
        hashes=np.insert(words.hashes, insert_positions, 0), owners=text_indices
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[pa.Table]:
    """Yield the deduplicated items in blocks of at most `block_chars`, give or take one item."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitized_text().alias("text")
    ).distinct()
    cumulative_chars = ordered.running_sum(
        F.greatest(F.length("text"), F.lit(_MIN_ITEM_CHARS))
    )
    keyed_df = items.withColumns({"all": F.lit(True), "digest": F.xxhash64("text")})
    cumulative_df = ordered.with_window_measures(
        keyed_df, ["all"], ["item_id", "digest"], {"so_far": cumulative_chars}
    )
    blocks_df = materialize(
        cumulative_df.withColumn("block", F.expr(f"(so_far - 1) div {block_chars}")),
        "items",
    )
    for (block_id,) in sorted(blocks_df.select("block").distinct().collect()):
        yield blocks_df.filter(F.col("block") == block_id).select(
            "item_id", "text"
        ).toArrow()


def _match_by_block(
    df: DataFrame,
    benchmark: DataFrame,
    search: SearchConfig,
    apply_matches: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Call `apply_matches` on `df` and its matches once per block. No task holds two blocks."""

    def build_matches_column(items: pa.Table) -> Column:
        index = broadcast(df.sparkSession, BenchmarkIndex(items, search))

        @F.arrow_udf(_MATCHES_SCHEMA)
        def find_matches(texts: pa.Array) -> pa.Array:
            results = [
                row
                for chunk in chunk_texts(texts)
                for row in index.value.matches(texts[chunk])
            ]
            return pa.array(results, pa.list_(pa.struct(_MATCH_FIELDS)))

        return find_matches(sanitized_text())

    if not 0 <= search.max_edit_rate < 0.5:
        raise ValueError("max_edit_rate must be at least 0 and below 0.5")
    for block_index, items in enumerate(
        _iter_benchmark_blocks(benchmark, search.block_chars)
    ):
        df = apply_matches(
            materialize(df, "searched") if block_index else df,
            build_matches_column(items),
        )
    return df


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each row's `doc_id` and its `matches` against `benchmark` (`item_id`, `text`).

    Each match is the closest passage for one item: `item_id`, the passage's `start` and `end` as
    zero-based code point offsets, and its edit `distance` in words. Matches are sorted by item.
    """

    def append_matches(df: DataFrame, matches: Column) -> DataFrame:
        return df.withColumn("matches", F.concat("matches", matches))

    initial_df = docs.select(
        "doc_id", "text", F.array().cast(_MATCHES_SCHEMA).alias("matches")
    )
    result_df = _match_by_block(initial_df, benchmark, search, append_matches)
    return result_df.select("doc_id", F.sort_array("matches").alias("matches"))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows of `docs` that contain a passage matching any benchmark item."""
    return _match_by_block(
        docs, benchmark, search, lambda df, matches: df.filter(F.size(matches) == 0)
    )
