"""The words and characters of many texts at once, as NumPy arrays, for use inside tasks."""

import unicodedata
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some forty times the size of their text.
CHUNK_BYTES = 1 << 19

CHAR_CLASSES = LOWER, UPPER, DIGIT, IDEOGRAPH, PUNCTUATION, SYMBOL, SPACE, NEWLINE = (
    range(8)
)

_PROSE_PUNCTUATION = ".,;:'\"()-?¿«»‘’“”„–—…。、，"
_HASH_BASE = 0x9E3779B97F4A7C15


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return NEWLINE if character == "\n" else SPACE
    if category[0] == "L" and "\u3040" <= character <= "\u9fff":
        return IDEOGRAPH
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    if category[0] == "N":
        return DIGIT
    return PUNCTUATION if character in _PROSE_PUNCTUATION else SYMBOL


# Both tables cover the Basic Multilingual Plane. What lies beyond it counts as a symbol.
_CHAR_CLASS_TABLE = np.array(
    [_classify_char(chr(point)) for point in range(1 << 16)], np.uint8
)
_CASEFOLD_TABLE = np.array(
    [ord(chr(point).casefold()[0]) for point in range(1 << 16)], np.uint16
)
_CASEFOLD_TABLE[_CHAR_CLASS_TABLE > IDEOGRAPH] = 0


class TokenizedWords(NamedTuple):
    """All words of some texts in order: hash, number of the text, and span of code points in it."""

    hashes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def chunk_by_size(sizes: np.ndarray, total: int) -> Iterator[slice]:
    """Cut a sequence into runs whose `sizes` add up to about `total`, to bound working memory."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // total)) + 1
    return (slice(*bounds) for bounds in pairwise([0, *cuts.tolist(), len(sizes)]))


def chunk_texts(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about `size` bytes."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + 1, size)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values, by the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one array, each followed by a space, and the length of each with its space."""
    joined = " ".join([*texts.to_pylist(), ""]).encode("utf-32-le")
    return (
        np.frombuffer(joined, np.uint32).astype(np.intp),
        pc.utf8_length(texts).to_numpy() + 1,
    )


def count_char_classes(texts: pa.Array) -> np.ndarray:
    """How many characters of each of the KINDS every text has: a row per text."""
    points, lengths = _to_code_points(texts)
    cells = np.repeat(np.arange(len(texts)) * len(CHAR_CLASSES), lengths)
    cells += _CHAR_CLASS_TABLE.take(points, mode="clip")
    counts = np.bincount(cells, minlength=len(texts) * len(CHAR_CLASSES)).reshape(
        -1, len(CHAR_CLASSES)
    )
    counts[:, SPACE] -= 1
    return counts


def tokenize_words(texts: pa.Array, stem_chars: int = 0) -> TokenizedWords:
    """The runs of letters and digits, hashed regardless of case. An ideograph is a word alone.

    With `stem_chars`, each longer word is preceded by its stem, which is that much of its start.
    """
    points, lengths = _to_code_points(texts)
    kinds = _CHAR_CLASS_TABLE.take(points, mode="clip")
    in_word = kinds <= IDEOGRAPH
    in_run = kinds < IDEOGRAPH
    apart = np.ones(len(points) + 1, bool)
    apart[1:-1] = ~(in_run[1:] & in_run[:-1])
    starts = np.flatnonzero(in_word & apart[:-1])
    ends = np.flatnonzero(in_word & apart[1:]) + 1
    if stem_chars:
        long = np.flatnonzero(ends - starts > stem_chars)
        stems = starts[long]
        starts = np.insert(starts, long, stems)
        ends = np.insert(ends, long, stems + stem_chars)

    # A word's hash is a polynomial in its characters: a difference of two running sums, multiplied
    # by the power that makes it independent of where the word stands.
    powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), len(points)))
    sums = np.zeros(len(points) + 1, np.uint64)
    np.multiply(_CASEFOLD_TABLE.take(points, mode="clip"), powers, out=sums[1:])
    np.cumsum(sums, out=sums)
    hashes = (
        (sums[ends] - sums[starts])
        * powers[::-1][starts]
        * pow(_HASH_BASE, -len(points), 1 << 64)
    )

    text_ends = np.cumsum(lengths)
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    origins = np.repeat(text_ends - lengths, counts)
    owners = np.repeat(np.arange(len(texts)), counts)
    return TokenizedWords(mix64(hashes), owners, starts - origins, ends - origins)


def is_consecutive_duplicate(values: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Whether each value equals the one before it and has the same owner."""
    same = np.zeros(len(values), bool)
    same[1:] = (values[1:] == values[:-1]) & (owners[1:] == owners[:-1])
    return same


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The whole numbers of several ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
