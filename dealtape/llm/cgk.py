"""Locality-sensitive hashing (LSH) of word sequences under edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current word, and a random bit that depends only on the step and that word decides
whether to advance. Walks over similar sequences resynchronize after an edit, which maps edit
distance to Hamming distance, where sampling a few positions is a locality-sensitive hash.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

POSITIONS_PER_TABLE = 4
TABLES_PER_WALK = 6
MAX_WALKS = 2048

_CALIBRATION_TRIALS = 500


def hashes_to_symbols(hashes: np.ndarray) -> np.ndarray:
    """Convert word hashes to embedding symbols. Symbols are odd because 0 is the end sentinel."""
    return hashes.astype(np.uint32) | 1


@dataclass(frozen=True)
class HashFamily:
    """Random walks over windows of `size` words, each sampled into TABLES_PER_WALK hash tables."""

    size: int
    coins: np.ndarray
    places: np.ndarray
    factors: np.ndarray

    @classmethod
    def draw(cls, size: int, num_walks: int, rng: np.random.Generator) -> "HashFamily":
        """Generate a random hash family.

        A walk averages two steps per word. Each table samples one position per segment of the walk.
        """
        shape = (num_walks, TABLES_PER_WALK, POSITIONS_PER_TABLE)
        relative_positions = (
            np.arange(POSITIONS_PER_TABLE) + rng.random(shape)
        ) / POSITIONS_PER_TABLE
        return cls(
            size,
            coins=rng.integers(1 << 32, size=(2 * size, num_walks, 1), dtype=np.uint32)
            | 1,
            places=(relative_positions * 2 * size).astype(np.intp),
            factors=rng.integers(1 << 64, size=(*shape, 1), dtype=np.uint64) | 1,
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the emitted symbols for each row of `windows`, shaped (step, walk, window)."""
        symbols = np.pad(windows, ((0, 0), (0, 1))).ravel()
        positions = np.arange(0, len(symbols), self.size + 1) + np.zeros(
            self.coins.shape[1:], np.intp
        )
        embedding = np.empty((len(self.coins), *positions.shape), np.uint32)
        for step_symbols, multipliers in zip(embedding, self.coins):
            symbols.take(positions, out=step_symbols, mode="clip")
            positions += (step_symbols * multipliers) >> 31
        return embedding

    def signatures(self, windows: np.ndarray) -> np.ndarray:
        """Return LSH signatures, shaped (table, window). Each table hashes independently."""
        walk_indices = np.arange(len(self.places))[:, None, None]
        sampled = self.embed(windows)[self.places, walk_indices]
        return (sampled * self.factors).sum(axis=2).reshape(-1, len(windows))

    @property
    def windows_at_once(self) -> int:
        """The batch size, in windows, that keeps an embedding within a few megabytes."""
        return max(1, (1 << 20) // self.coins.size)


def _apply_random_edits(
    words: np.ndarray, size: int, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random deletions, substitutions or insertions to the first `size` words of each row."""
    edit_positions = rng.random((len(words), size)).argsort(axis=1)[:, :num_edits]
    edit_types = np.zeros(words.shape, int)
    np.put_along_axis(
        edit_types, edit_positions, rng.integers(1, 4, edit_positions.shape), axis=1
    )
    is_deletion = edit_types == 1
    is_substitution = edit_types == 2
    is_insertion = edit_types == 3
    new_symbols = hashes_to_symbols(rng.integers(1 << 32, size=words.shape))
    slots = np.stack(
        [np.where(is_substitution, new_symbols, words), new_symbols], axis=2
    ).reshape(len(words), -1)
    is_unused = np.stack([is_deletion, ~is_insertion], axis=2).reshape(len(words), -1)
    return np.take_along_axis(slots, is_unused.argsort(axis=1, kind="stable"), axis=1)[
        :, :size
    ]


def calibrate_hash_family(
    size: int, num_edits: int, recall: float, seed: int
) -> HashFamily:
    """Build a family in which windows `num_edits` edits apart collide with probability `recall`.

    The embedding's theoretical distortion bound is far too pessimistic for choosing the number of
    walks, so the collision probability is estimated from random edits. Recall is higher in an
    actual search, since windows offset by a word or two also have a chance to collide.
    """
    rng = np.random.default_rng([seed, size])
    num_walks = 1
    while num_walks <= MAX_WALKS:
        family = HashFamily.draw(size, num_walks, rng)
        words = hashes_to_symbols(
            rng.integers(1 << 32, size=(_CALIBRATION_TRIALS, size + num_edits))
        )
        edited_words = _apply_random_edits(words, size, num_edits, rng)
        collisions = family.signatures(words[:, :size]) == family.signatures(
            edited_words
        )
        if collisions.any(axis=0).mean() >= recall:
            return family
        num_walks += -(-num_walks // 2)
    raise ValueError(
        f"recall {recall} is out of reach for {num_edits} edits in {size} words"
    )


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of `pattern` within `text`.

    Uses the bit-parallel algorithm of Myers (1999), with one bit per word of the pattern.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        match_bits = match_masks.get(word, 0) | vert_neg
        diag_zero = (((match_bits & vert_pos) + vert_pos) ^ vert_pos) | match_bits
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best
