"""Brute-force reference implementations that compute the operators' expected results."""

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations, cycle

import xxhash

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_shared_lines(rows):
    """Yield (doc_id, line count, dropped line count, deduplicated text) per (doc_id, text)."""

    def normalise(line):
        return line.strip(string.whitespace).translate(_TO_LOWER)

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for line in (text or "").split("\n"):
            first_doc_ids.setdefault(normalise(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            x
            for x in lines
            if doc_id is None
            or len(normalise(x)) < 10
            or first_doc_ids[normalise(x)] == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), text and "\n".join(
            kept_lines
        )


def simhash(text, shingle_size=4):
    words = split_words((text or "").translate(_TO_LOWER))
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, max_distance):
    """Map each unsigned fingerprint to its connected component under Hamming distance."""
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for a, b in combinations(list(components), 2):
        if (a ^ b).bit_count() <= max_distance and b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicates(rows):
    """Yield (doc_id, fingerprint, minimum doc_id in its component) per (doc_id, text)."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    components = find_connected_components([fp for _, fp in fingerprints], 4)
    for doc_id, fingerprint in fingerprints:
        ids = (
            other_id
            for other_id, fp in fingerprints
            if fp in components[fingerprint] and other_id is not None
        )
        yield doc_id, fingerprint, min(ids, default=None)


def edit_distances(pattern, text, anywhere):
    """Return the edit distance from `pattern` to each prefix of `text`.

    If `anywhere` is true, use the best-matching suffix of each prefix instead.
    """
    row = [0 if anywhere else length for length in range(len(text) + 1)]
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_word != text_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def compute_base_metrics(text):
    words = split_words(text)
    lines = [x for x in (text or "").split("\n") if split_words(x)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def source_weights(sources):
    return dict(
        zip(
            sorted(sources, key=lambda name: (name is None, name or "")),
            cycle([3, 1, 2]),
        )
    )


def source_targets(sizes, weights, budget_share=Fraction(3, 2), max_epochs=2):
    targets, budget, uncapped = {}, budget_share * sum(sizes.values()), set(sizes)
    while uncapped:
        words_per_weight = (budget - sum(targets.values())) / sum(
            weights[name] for name in uncapped
        )
        capped = {
            name
            for name in uncapped
            if words_per_weight * weights[name] > max_epochs * sizes[name]
        }
        if not capped:
            return {
                **targets,
                **{name: words_per_weight * weights[name] for name in uncapped},
            }
        targets.update({name: max_epochs * sizes[name] for name in capped})
        uncapped -= capped
    return targets
