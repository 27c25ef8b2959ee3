"""Filter documents by their ratio of content to boilerplate.

A conditional random field (CRF) labels the lines of a document as one sequence, so an ambiguous
line, such as a heading or a single word, tends to get the label of its neighbours. The CRF is
trained on the corpus with weak supervision: heuristics label the lines that are clearly prose or
clearly boilerplate and leave the rest unlabelled. A document is kept if it passes two base rules
(word count and repetition) and its content share is high enough.

Words are split on ASCII whitespace and lines on line feeds. Blank lines are not labelled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.llm.corpus import sanitized_text
from dealtape.llm.crf import UNKNOWN_LABEL, LinearChainCRF, fit_crf
from dealtape.llm.words import (
    DIGIT,
    IDEOGRAPH,
    LOWER,
    SYMBOL,
    UPPER,
    count_char_classes,
    chunk_texts,
    is_consecutive_duplicate,
    mix64,
)

BOILERPLATE, CONTENT = 0, 1
REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

_SENTENCE_END = r"[^.!?][.!?。！？][\"'”»)]?\s*$"
# Pattern for legal notices and site UI text, and the maximum word count of such a line.
_NOTICE = (
    r"(?i)©|all rights reserved|(licensed|released) under|(uses?|accept) cookies|enable javascript"
    r"|(cookie|privacy) policy|terms of (use|service)|^(sign|log) ?(in|up)\b|subscribe (to|now)"
    r"|click here|^read more|^share this"
)
_MAX_NOTICE_WORDS = 25
_MAX_CHAIN_LINES = 16


class LineFeatures(NamedTuple):
    """Per-line CRF features. Each is between 0 and 1, and `length` is log-scaled."""

    constant: float
    length: float
    ends_sentence: float
    capital_share: float
    digit_share: float
    symbol_share: float
    stutter_share: float
    is_notice: float
    is_repeat: float


# Initial parameters for training. A weight keeps its prior if the corpus has no evidence for it.
PRIOR = LinearChainCRF(
    weights=np.array(
        LineFeatures(
            constant=-1.0,
            length=4.0,
            ends_sentence=1.5,
            capital_share=-5.0,
            digit_share=-6.0,
            symbol_share=-9.0,
            stutter_share=-9.0,
            is_notice=-6.0,
            is_repeat=-1.0,
        )
    ),
    transitions=np.array([[0.5, -0.5], [-0.5, 0.5]]),
)


@dataclass(frozen=True)
class QualityThresholds:
    """Minimum word count, maximum repetition and minimum content share to keep a document."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


class _TokenizedLines:
    """A batch of texts split into non-blank lines and their words."""

    def __init__(self, texts: pa.Array):
        split_lines = pc.split_pattern(texts, "\n")
        trimmed = pc.ascii_trim_whitespace(split_lines.flatten())
        has_word = pc.not_equal(trimmed, "")
        self.lines = split_lines.flatten().filter(has_word)
        self.owners = pc.list_parent_indices(split_lines).filter(has_word).to_numpy()
        self.bounds = self.owners.searchsorted(np.arange(len(texts) + 1))

        words = pc.ascii_split_whitespace(trimmed.filter(has_word))
        self.word_codes = words.flatten().dictionary_encode().indices.to_numpy()
        self.word_lines = pc.list_parent_indices(words).to_numpy()
        self.n_words = pc.list_value_length(words).to_numpy()
        self.word_chars = self.per_line(pc.utf8_length(words.flatten()).to_numpy())

        line_keys = (
            self.owners * len(self.lines)
            + self.lines.dictionary_encode().indices.to_numpy()
        )
        self.is_repeat = np.ones(len(self.lines), bool)
        self.is_repeat[np.unique(line_keys, return_index=True)[1]] = False

    def per_line(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.word_lines, word_values, len(self.lines))

    def per_text(self, line_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, line_values, len(self.bounds) - 1).astype(
            np.int64
        )

    def has(self, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(self.lines, pattern).to_numpy(
            zero_copy_only=False
        )

    def repeated_words(self) -> np.ndarray:
        """Return a mask of the words in any REPEAT_WINDOW-word n-gram repeated within its text."""
        text_indices = self.owners[self.word_lines]
        n_words = len(self.word_codes)
        word_hashes = mix64(
            (text_indices * n_words + self.word_codes + 1).astype(np.uint64)
        )
        n_windows = max(n_words - REPEAT_WINDOW + 1, 0)
        window_hashes = np.zeros(n_windows, np.uint64)
        for shift in range(REPEAT_WINDOW):
            window_hashes = (
                window_hashes * 1_000_003 + word_hashes[shift : shift + n_windows]
            )
        window_ids = pa.array(window_hashes).dictionary_encode().indices.to_numpy()
        is_duplicate = np.bincount(window_ids)[window_ids] > 1
        covered = np.zeros(n_words, bool)
        for shift in range(REPEAT_WINDOW):
            covered[shift : shift + n_windows] |= is_duplicate
        return covered

    def features(self) -> LineFeatures:
        char_counts = count_char_classes(self.lines).T
        n_letters = char_counts[LOWER] + char_counts[UPPER] + char_counts[IDEOGRAPH]
        n_consecutive_dups = self.per_line(
            is_consecutive_duplicate(self.word_codes, self.word_lines)
        )
        return LineFeatures(
            constant=np.ones(len(self.lines)),
            length=np.minimum(
                np.log2(self.n_words + char_counts[IDEOGRAPH] / 2) / 5, 1
            ),
            ends_sentence=self.has(_SENTENCE_END),
            capital_share=np.maximum(char_counts[UPPER] - 1, 0)
            / np.maximum(n_letters, 1),
            digit_share=char_counts[DIGIT] / self.word_chars,
            symbol_share=np.minimum(
                2 * char_counts[SYMBOL] / (self.n_words + char_counts[IDEOGRAPH] + 2), 1
            ),
            stutter_share=n_consecutive_dups / self.n_words,
            is_notice=self.has(_NOTICE) & (self.n_words <= _MAX_NOTICE_WORDS),
            is_repeat=self.is_repeat,
        )


def obvious_labels(line: LineFeatures) -> np.ndarray:
    """Label clean, full sentences CONTENT, notices and noise BOILERPLATE, the rest UNKNOWN_LABEL."""
    shares = [
        line.capital_share,
        line.digit_share,
        line.symbol_share,
        line.stutter_share,
    ]
    noise = np.max(shares, axis=0)
    is_prose = (
        line.ends_sentence & (line.length >= 0.4) & (noise < 0.2) & ~line.is_repeat
    )
    is_noise = (noise > 0.6) & (line.length >= 0.4)
    return np.select(
        [line.is_notice | is_noise, is_prose], [BOILERPLATE, CONTENT], UNKNOWN_LABEL
    )


def fit_line_model(
    docs: DataFrame,
    max_training_chains: int = 2000,
    label_lines: Callable[[LineFeatures], np.ndarray] = obvious_labels,
) -> LinearChainCRF:
    """Fit the CRF on at most `max_training_chains` distinct sequences of up to 16 lines.

    Sampling is hash-based, so reruns are deterministic. Returns PRIOR if the corpus has no lines.
    """

    def extract_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in chunk_texts(batch["text"])
        ):
            lines = _TokenizedLines(texts)
            features = lines.features()
            matrix = np.column_stack([*features, label_lines(features)])
            line_positions = np.arange(len(matrix)) - lines.bounds[lines.owners]
            chain_bounds = np.append(
                np.flatnonzero(line_positions % _MAX_CHAIN_LINES == 0), len(matrix)
            )
            offsets = pa.array(chain_bounds * matrix.shape[1], pa.int32())
            yield pa.record_batch(
                {"chain": pa.ListArray.from_arrays(offsets, matrix.ravel())}
            )

    sample_modulus = max(1, docs.count() // max_training_chains)
    sampled_docs = docs.filter(F.pmod(F.xxhash64("text"), F.lit(sample_modulus)) == 0)
    chains = sampled_docs.select(sanitized_text().alias("text")).mapInArrow(
        extract_chains, "chain array<double>"
    )
    sample = (
        chains.distinct()
        .orderBy(F.xxhash64("chain"))
        .limit(max_training_chains)
        .collect()
    )
    matrices = [np.reshape(row.chain, (-1, len(PRIOR.weights) + 1)) for row in sample]
    return fit_crf([(matrix[:, :-1], matrix[:, -1]) for matrix in matrices], PRIOR)


_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, content_chars bigint, is_content array<boolean>"
)


def _compute_metrics(texts: pa.Array, model: LinearChainCRF) -> pa.StructArray:
    lines = _TokenizedLines(texts)
    features = np.column_stack(lines.features())
    labels = [
        model.viterbi(features[start:end]) for start, end in pairwise(lines.bounds)
    ]
    is_content = pa.array(labels, pa.list_(pa.bool_()))
    content_chars = lines.word_chars * is_content.flatten().to_numpy(
        zero_copy_only=False
    )
    metrics = {
        "n_words": lines.per_text(lines.n_words),
        "word_chars": lines.per_text(lines.word_chars),
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN).cast(pa.int64()),
        "n_dup_lines": lines.per_text(lines.is_repeat),
        "n_repeat_words": lines.per_text(lines.per_line(lines.repeated_words())),
        "content_chars": lines.per_text(content_chars),
        "is_content": is_content,
    }
    return pa.record_batch(metrics).to_struct_array()


def _metrics_column(model: LinearChainCRF) -> Column:
    @F.arrow_udf(_METRICS_SCHEMA)
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_metrics(texts[chunk], model) for chunk in chunk_texts(texts)]
        )

    return metrics_udf(sanitized_text())


def _evaluate_rules(
    metrics: Column, thresholds: QualityThresholds
) -> dict[str, Column]:
    n_words = metrics["n_words"]
    n_repeat_words = metrics["n_repeat_words"]
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    )
    content_share = metrics["content_chars"] / F.greatest(
        metrics["word_chars"], F.lit(1)
    )
    is_kept = ~base_failed & (content_share >= thresholds.min_content_share)
    return {"base_failed": base_failed, "kept": is_kept, "content_share": content_share}


def evaluate_documents(
    docs: DataFrame,
    model: LinearChainCRF,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return metrics, line labels and rule results per row, including duplicates and null ids.

    `word_chars` counts the code points in words, `n_symbols` the matches of SYMBOL_PATTERN,
    `n_dup_lines` the non-blank lines that duplicate an earlier line, and `n_repeat_words` the words
    in any repeated 5-gram. `is_content` has a label per non-blank line, and `content_share` is the
    fraction of `word_chars` in content lines. A null, empty or blank text has all-zero metrics and
    fails the base rules.
    """
    metrics_df = docs.select("doc_id", _metrics_column(model).alias("measures"))
    rule_columns = _evaluate_rules(F.col("measures"), thresholds)
    return metrics_df.withColumns(rule_columns).select(
        "doc_id", "measures.*", *rule_columns
    )


def drop_low_quality(
    docs: DataFrame,
    model: LinearChainCRF,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that `evaluate_documents` marks as kept, unchanged and without a shuffle."""
    return docs.filter(_evaluate_rules(_metrics_column(model), thresholds)["kept"])
