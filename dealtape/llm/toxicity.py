"""Score toxicity with two Kneser-Ney word-bigram models, one for toxic and one for ordinary text.

Each class backs off from its own bigram counts to its own continuation counts, and then to
continuation counts shared by both classes. Class-specific counts are kept only for n-grams whose
document frequency, excluding copies, differs significantly between the classes. The probability
mass of all other n-grams, especially rare ones, goes to the shared backoff, where it favours neither
class. Otherwise, sampling noise in the minority class's vocabulary would outweigh the few words that
make a document toxic.

A word longer than STEM_CHARS characters is predicted in two steps, first its stem and then the full
word, and each step is treated as a word below. This pools the counts of rare forms of the same stem.

A text's evidence is the difference between its two per-word log-likelihoods, which Platt scaling
converts to a probability. N-grams are counted in Spark. The models are broadcast in blocks of
bounded size, and scoring takes one pass per block, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.llm.corpus import broadcast, sample_labelled_documents, sanitized_text
from dealtape.llm.words import (
    TokenizedWords,
    tokenize_words,
    chunk_texts,
    is_consecutive_duplicate,
    chunk_by_size,
    sigmoid,
)
from dealtape.storage import ManagedFolders, materialize, new_temp_path, write_table

CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75
STEM_CHARS = 4
# Words are hashed to this many bits. Id 0 doubles as the start-of-text token.
WORD_HASH_BITS = 20
VOCABULARY_SIZE = 1 << WORD_HASH_BITS
# Critical value of the G statistic at p = 0.001.
G_TEST_THRESHOLD = 10.83
# In a large corpus even small differences are significant, so also require a minimum effect size.
MIN_RATE_RATIO = 2.5

_CONTEXT_BITS = 32
# The per-text overhead limits the number of texts in a chunk, so their indices fit in 16 bits.
_COUNTED_AT_ONCE_BYTES = 2 << 20
_BYTES_PER_TEXT = 64
_COUNT_COLUMNS = [f"{label}_{unit}" for unit in ("uses", "docs") for label in CLASSES]
_LIKELIHOOD_COLUMNS = [f"{label}_log_likelihood" for label in CLASSES]
_NO_BIGRAM = -1
_EVIDENCE_BIN_WIDTH = 0.002


def _words_to_bigrams(
    tokens: TokenizedWords,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, previous word id and word id of every word."""
    words = (tokens.hashes >> (64 - WORD_HASH_BITS)).view(np.int64)
    previous = np.where(np.diff(tokens.owners, prepend=-1) == 0, np.roll(words, 1), 0)
    return tokens.owners, previous, words


def _extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _words_to_bigrams(tokenize_words(texts, STEM_CHARS))


def _count_ngrams(texts: pa.Array, labels: np.ndarray) -> pa.RecordBatch:
    """Count occurrences and documents per class for each `gram` (a bigram, or a word if negative).

    `seen_after` is a bitmap with _CONTEXT_BITS bits per class, in which each word preceding the
    n-gram sets one bit. A word's own stem is skipped, since it precedes every occurrence of the word.
    """
    tokens = tokenize_words(texts, STEM_CHARS)
    text_indices, previous, words = _words_to_bigrams(tokens)
    word_contexts = np.where(
        is_consecutive_duplicate(tokens.starts, text_indices),
        np.roll(previous, 1),
        previous,
    )
    ngrams = np.concatenate(
        [previous << WORD_HASH_BITS | words, _NO_BIGRAM << WORD_HASH_BITS | words]
    )
    contexts = np.concatenate(
        [np.where(previous, np.roll(word_contexts, 1), 0), word_contexts]
    )
    packed_keys = (
        ngrams * len(texts) + np.tile(text_indices, 2)
    ) * _CONTEXT_BITS + contexts % _CONTEXT_BITS
    ngram_text_keys, context_bits = np.divmod(np.sort(packed_keys), _CONTEXT_BITS)
    ngrams, text_indices = np.divmod(ngram_text_keys, len(texts))
    is_first, is_first_in_text = (
        np.diff(x, prepend=x[:1] - 1) != 0 for x in (ngrams, ngram_text_keys)
    )
    bins = (np.cumsum(is_first) - 1) * 2 + labels[text_indices]
    starts = np.flatnonzero(is_first)
    histograms = (
        np.bincount(x, minlength=2 * len(starts))
        for x in (bins, bins[is_first_in_text])
    )
    counts = [
        histogram[label::2].astype(np.int32)
        for histogram in histograms
        for label in (0, 1)
    ]
    seen_after = np.bitwise_or.reduceat(
        1 << (context_bits + _CONTEXT_BITS * labels[text_indices]), starts
    )
    return pa.record_batch(
        [ngrams[starts], seen_after, *counts], ["gram", "seen_after", *_COUNT_COLUMNS]
    )


def _estimate_independent_uses(label: int) -> Column:
    """Estimate an n-gram's document frequency in a class, excluding copied text.

    The frequency is capped at the number of distinct preceding words, estimated by linear counting.
    """
    class_bitmap = F.shiftrightunsigned("seen_after", _CONTEXT_BITS * label)
    unset_fraction = (
        1
        - F.bit_count(class_bitmap.bitwiseAND((1 << _CONTEXT_BITS) - 1)) / _CONTEXT_BITS
    )
    return F.least(
        f"{CLASSES[label]}_docs", F.rint(-_CONTEXT_BITS * F.log(unset_fraction))
    )


def _g_statistic(class_sizes: list[int]) -> Column:
    """Return the G statistic testing whether an n-gram's `support` is independent of the class."""
    total = sum(class_sizes)
    supports = [F.col(f"{label}_support") for label in CLASSES]
    total_support, terms = sum(supports), []
    for support, size in zip(supports, class_sizes):
        for observed, marginal in (
            (support, total_support),
            (size - support, total - total_support),
        ):
            expected = marginal * (size / max(total, 1))
            terms.append(
                F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
                    0.0
                )
            )
    rates = [support / max(size, 1) for support, size in zip(supports, class_sizes)]
    rates_differ = (total_support > 1) & (
        F.greatest(*rates) >= MIN_RATE_RATIO * F.least(*rates)
    )
    return F.when(rates_differ, 2 * sum(terms)).otherwise(0.0)


def _compute_word_statistics(sample: DataFrame, significance: float) -> DataFrame:
    """Return a row per `word` (with `previous` = -1) and a row per significant bigram ending in it.

    Every row has occurrence counts per class and the G statistic `g`. Summing `*_contexts` over a
    word's rows gives its continuation counts: the number of distinct words it follows, per class
    and overall.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_sizes = pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_TEXT
            for chunk in chunk_by_size(text_sizes, _COUNTED_AT_ONCE_BYTES):
                yield _count_ngrams(
                    batch["text"][chunk], batch["label"][chunk].to_numpy()
                )

    class_sizes = dict(sample.groupBy("label").count().collect())
    schema = ", ".join(
        ["gram bigint, seen_after bigint", *(f"{name} int" for name in _COUNT_COLUMNS)]
    )
    ngrams = (
        sample.mapInArrow(count_partition, schema)
        .groupBy("gram")
        .agg(
            F.expr("bit_or(seen_after) AS seen_after"),
            *(F.sum(x).alias(x) for x in _COUNT_COLUMNS),
        )
        .withColumns(
            {
                f"{name}_support": _estimate_independent_uses(i)
                for i, name in enumerate(CLASSES)
            }
        )
        .withColumn("g", _g_statistic([class_sizes.get(label, 0) for label in (0, 1)]))
    )
    is_bigram = F.col("gram") >= 0
    is_retained = ~is_bigram | (F.col("g") >= significance)
    previous = F.when(is_retained, F.shiftright("gram", WORD_HASH_BITS)).otherwise(
        _NO_BIGRAM
    )
    word = F.col("gram").bitwiseAND(VOCABULARY_SIZE - 1)
    stat_columns = ("ordinary_uses", "toxic_uses", "g")
    return ngrams.groupBy(word.alias("word"), previous.alias("previous")).agg(
        *(
            F.sum(F.when(is_retained, F.col(name)).otherwise(0)).alias(name)
            for name in stat_columns
        ),
        *(
            F.count_if(is_bigram & (F.col(f"{c}_uses") > 0)).alias(f"{c}_contexts")
            for c in CLASSES
        ),
        F.count_if(is_bigram).alias("shared_contexts"),
    )


@dataclass(frozen=True)
class KneserNeyPair:
    """The ordinary and toxic language models, with the class as the first array axis.

    P(word | previous) is the bigram's discounted relative frequency, if it is in `bigrams`, plus
    `backoff[previous] * lower[word]`. A model block covers only the previous words in `contexts`.
    """

    lower: np.ndarray
    backoff: np.ndarray
    bigrams: np.ndarray
    shares: np.ndarray
    contexts: range = range(VOCABULARY_SIZE)

    @classmethod
    def estimate(
        cls, words: pa.Table, bigrams: pa.Table, significance: float
    ) -> "KneserNeyPair":
        def sum_by_word(*columns: str) -> np.ndarray:
            word_ids = words["word"].to_numpy()
            return np.array(
                [
                    np.bincount(word_ids, words[name].to_numpy(), VOCABULARY_SIZE)
                    for name in columns
                ]
            )

        def interpolate(
            counts: np.ndarray, keep_mask: np.ndarray, lower_order: np.ndarray
        ) -> np.ndarray:
            discounted = np.maximum(counts - DISCOUNT, 0) * keep_mask
            discounted /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
            return (
                discounted + (1 - discounted.sum(axis=1, keepdims=True)) * lower_order
            )

        shared_probs = interpolate(
            sum_by_word("shared_contexts"), np.True_, np.float64(1 / VOCABULARY_SIZE)
        )
        continuation_counts = sum_by_word(*(f"{label}_contexts" for label in CLASSES))
        is_significant = sum_by_word("g") >= significance
        # Significant words get their fully interpolated probability. The remaining mass is split
        # among the other words in proportion to the shared distribution.
        class_probs = (
            interpolate(continuation_counts, np.True_, shared_probs) * is_significant
        )
        other_probs = shared_probs * ~is_significant
        lower = (
            class_probs
            + other_probs
            * (1 - class_probs.sum(axis=1, keepdims=True))
            / other_probs.sum()
        )

        bigrams = bigrams.sort_by([("previous", "ascending"), ("word", "ascending")])
        previous = bigrams["previous"].to_numpy()
        word = bigrams["word"].to_numpy()
        count_columns = [f"{label}_uses" for label in CLASSES]
        shares = np.maximum(
            np.array([bigrams[name].to_numpy() for name in count_columns]) - DISCOUNT, 0
        )
        shares /= np.maximum(sum_by_word(*count_columns)[:, previous], 1)
        backoff = 1 - np.array(
            [
                np.bincount(previous, class_shares, VOCABULARY_SIZE)
                for class_shares in shares
            ]
        )
        return cls(
            np.float32(lower),
            np.float32(backoff),
            previous << WORD_HASH_BITS | word,
            shares,
        )

    def probabilities(self, previous: np.ndarray, words: np.ndarray) -> np.ndarray:
        backoff = self.backoff.take(previous, axis=1)
        probs = backoff * self.lower.take(words, axis=1)
        candidates = np.flatnonzero(backoff.min(axis=0) < 1)
        lookup_keys = previous[candidates] << WORD_HASH_BITS | words[candidates]
        indices = self.bigrams.searchsorted(lookup_keys).clip(max=len(self.bigrams) - 1)
        is_match = self.bigrams[indices] == lookup_keys
        probs[:, candidates[is_match]] += self.shares[:, indices[is_match]]
        return probs

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return this block's contribution to the mean per-word log-probability, by class and text.

        The result is 0 for a text with no words.
        """
        text_indices, previous, words = _extract_bigrams(texts)
        log_probs = np.log(self.probabilities(previous, words))
        log_probs *= (self.contexts.start <= previous) & (previous < self.contexts.stop)
        totals = np.array(
            [
                np.bincount(text_indices, class_log_probs, len(texts))
                for class_log_probs in log_probs
            ]
        )
        return totals / np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)


def _add_block_likelihoods(df: DataFrame, block: Broadcast) -> DataFrame:
    @F.arrow_udf(", ".join(f"{name} double" for name in _LIKELIHOOD_COLUMNS))
    def likelihoods_udf(texts: pa.Array) -> pa.Array:
        likelihoods = np.hstack(
            [block.value.log_likelihoods(texts[chunk]) for chunk in chunk_texts(texts)]
        )
        return pa.StructArray.from_arrays(list(likelihoods), _LIKELIHOOD_COLUMNS)

    sums = {name: F.col(name) + F.col("both")[name] for name in _LIKELIHOOD_COLUMNS}
    return df.withColumn("both", likelihoods_udf("text")).withColumns(sums).drop("both")


def _with_evidence(
    docs: DataFrame, blocks: Sequence[Broadcast], passthrough_col: str
) -> DataFrame:
    """Sum the log-likelihoods over all blocks and add the `evidence` column.

    Intermediate results are written to storage between blocks, so no task loads two blocks.
    """
    zeros = (F.lit(0.0).alias(name) for name in _LIKELIHOOD_COLUMNS)
    df = _add_block_likelihoods(
        docs.select(passthrough_col, sanitized_text().alias("text"), *zeros), blocks[0]
    )
    managed_folders = ManagedFolders(docs.sparkSession)
    temp_paths = []
    for block in blocks[1:]:
        temp_paths.append(
            managed_folders.claim(new_temp_path(docs.sparkSession, "scored"))
        )
        df = _add_block_likelihoods(write_table(df, temp_paths[-1]), block)
        managed_folders.remove(*temp_paths[:-1])
    ordinary, toxic = map(F.col, _LIKELIHOOD_COLUMNS)
    return df.drop("text").withColumn("evidence", toxic - ordinary)


def _fit_platt_scaling(labelled_df: DataFrame) -> tuple[float, float]:
    """Fit the log-odds slope and intercept on a histogram of `evidence` (Platt, 1999)."""
    histogram = labelled_df.groupBy(
        "label", F.round(F.col("evidence") / _EVIDENCE_BIN_WIDTH)
    ).count()
    labels, bins, counts = np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    n_toxic = counts @ labels
    n_ordinary = counts @ (1 - labels)
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    inputs = np.column_stack([bins * _EVIDENCE_BIN_WIDTH, np.ones(len(bins))])

    def loss(coefs: np.ndarray) -> float:
        return counts @ (np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs))

    coefs = np.array([0, np.log((n_toxic + 1) / (n_ordinary + 1))])
    for _ in range(50):
        probs = sigmoid(inputs @ coefs)
        hessian = (inputs.T * (counts * probs * (1 - probs))) @ inputs + 1e-9 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, inputs.T @ (counts * (targets - probs)))
        coefs = min((coefs + step / 2**halvings for halvings in range(20)), key=loss)
    return float(coefs[0]), float(coefs[1])


@dataclass(frozen=True)
class ToxicityClassifier:
    """A `KneserNeyPair` in broadcast blocks, with coefficients that map its evidence to log-odds."""

    models: Broadcast
    slope: float
    intercept: float
    further_blocks: Sequence[Broadcast] = ()

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, both per-word log-likelihoods, `evidence` and `score` for every row.

        `score` is the probability that the text is toxic, or 0 if the text is null or has no words.
        It does not depend on `doc_id`.
        """
        evidence_df = _with_evidence(
            docs, [self.models, *self.further_blocks], "doc_id"
        )
        probability = 1 / (1 + F.exp(-self.intercept - self.slope * F.col("evidence")))
        has_words = F.col("ordinary_log_likelihood") < 0
        return evidence_df.withColumn(
            "score", F.when(has_words, probability).otherwise(0.0)
        )


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 1_000_000,
    max_bigrams: int = 1_000_000,
    significance: float = G_TEST_THRESHOLD,
) -> ToxicityClassifier:
    """Fit the classifier on the full text of at most `max_training_rows` documents.

    Documents are selected by `sample_labelled_documents`, and label 1 means toxic. All significant
    bigrams are kept, in blocks of about `max_bigrams`; a block can exceed that limit because bigrams
    with the same first word stay together. If the classes do not differ, any text with words scores
    the fraction of toxic documents, or 0.5 if there are no labels.
    """
    if max_bigrams < 1:
        raise ValueError("max_bigrams must be at least 1")
    sample = sample_labelled_documents(
        docs.select("doc_id", "text"), labels, max_training_rows
    )
    sample = sample.select("label", sanitized_text().alias("text"))
    statistics = materialize(
        _compute_word_statistics(sample, significance), "word-statistics"
    )

    # At most VOCABULARY_SIZE + `max_bigrams` rows are collected at once, regardless of corpus size.
    is_unigram = F.col("previous") == _NO_BIGRAM
    stat_columns = ("ordinary_uses", "toxic_uses", "g")
    words = statistics.groupBy("word").agg(
        *(F.sum(F.when(is_unigram, F.col(name))).alias(name) for name in stat_columns),
        *(
            F.sum(f"{label}_contexts").alias(f"{label}_contexts")
            for label in (*CLASSES, "shared")
        ),
    )
    bigrams = statistics.filter("previous > 0").select(
        "previous", "word", *stat_columns
    )
    successor_counts = bigrams.groupBy("previous").count().toArrow()
    words = words.toArrow()
    sizes = np.bincount(
        successor_counts["previous"].to_numpy(),
        successor_counts["count"].to_numpy(),
        VOCABULARY_SIZE,
    )
    blocks = []
    for chunk in chunk_by_size(sizes, max_bigrams):
        block_bigrams = bigrams.filter(
            F.col("previous").between(chunk.start, chunk.stop - 1)
        )
        models = KneserNeyPair.estimate(words, block_bigrams.toArrow(), significance)
        blocks.append(
            broadcast(
                docs.sparkSession, replace(models, contexts=models.contexts[chunk])
            )
        )
    slope, intercept = _fit_platt_scaling(_with_evidence(sample, blocks, "label"))
    return ToxicityClassifier(blocks[0], slope, intercept, tuple(blocks[1:]))
