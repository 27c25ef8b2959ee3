"""Score document quality with a factorisation machine (Rendle, 2010).

Each document is a sparse vector x of hashed words, structural statistics and hashed metadata. Each
feature has a weight w and a latent vector v, and every pair of features interacts through the dot
product of their latent vectors. The sum over all pairs takes linear time, because

    sum over i < j of <v_i, v_j> x_i x_j  =  (|sum of v_i x_i|^2 - sum of |v_i x_i|^2) / 2.

Features are extracted from the full text on the executors. The model is trained on a bounded sample
and has a fixed size, so scoring takes a single pass with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.llm.corpus import sample_labelled_documents, sanitized_text
from dealtape.llm.words import (
    CHAR_CLASSES,
    NEWLINE,
    count_char_classes,
    tokenize_words,
    chunk_texts,
    concat_ranges,
    is_consecutive_duplicate,
    sigmoid,
)

# Features are indexed in this order: statistics, metadata, words.
NUM_STATISTICS = len(CHAR_CLASSES) + 6
METADATA_BUCKETS = 1 << 10
WORD_HASH_BITS = 13
NUM_FEATURES = NUM_STATISTICS + METADATA_BUCKETS + (1 << WORD_HASH_BITS)

_BATCH_SIZE = 64
_LEARNING_RATE = 0.1
_L2_PENALTY = 1e-3
# Clip statistics at this many standard deviations so that no single one dominates the score.
_STATISTIC_LIMIT = 4


class SparseRows(NamedTuple):
    """CSR matrix. Row r is the slice `offsets[r]:offsets[r + 1]` of `features` and `values`."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        offsets = np.append(0, np.cumsum(lengths))
        return SparseRows(
            offsets, self.features[entry_indices], self.values[entry_indices]
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum by row along the last axis. Rows are never empty, as each includes the statistics."""
        return np.add.reduceat(entry_values, self.offsets[:-1], axis=-1)


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Extract raw statistics, one-hot metadata buckets and L2-normalised log word counts."""
    n_docs = len(texts)
    words = tokenize_words(texts)
    char_counts = count_char_classes(texts)
    buckets = (words.hashes >> (64 - WORD_HASH_BITS)).view(np.int64)
    packed_keys, term_counts = np.unique(
        words.owners << WORD_HASH_BITS | buckets, return_counts=True
    )
    doc_indices, buckets = np.divmod(packed_keys, 1 << WORD_HASH_BITS)
    weights = np.log1p(term_counts)
    weights /= np.sqrt(np.bincount(doc_indices, weights**2, n_docs))[doc_indices]

    n_words = np.bincount(words.owners, minlength=n_docs)
    inv_n_words = 1 / np.maximum(n_words, 1)
    n_repeats = np.bincount(
        words.owners, is_consecutive_duplicate(words.hashes, words.owners), n_docs
    )
    statistics = np.column_stack(
        [
            np.sqrt(char_counts / (char_counts.sum(axis=1, keepdims=True) + 20)),
            np.log1p(n_words),
            np.log1p(n_words / (char_counts[:, NEWLINE] + 1)),
            np.log1p(
                np.bincount(words.owners, words.ends - words.starts, n_docs)
                * inv_n_words
            ),
            n_repeats * inv_n_words,
            np.bincount(doc_indices, minlength=n_docs) * inv_n_words,
            np.bincount(doc_indices, term_counts == 1, n_docs) * inv_n_words,
        ]
    )

    meta_buckets = metadata.flatten().to_numpy()
    all_rows = np.arange(n_docs)
    coo_blocks = [
        (
            all_rows.repeat(NUM_STATISTICS),
            np.tile(np.arange(NUM_STATISTICS), n_docs),
            statistics.ravel(),
        ),
        (
            all_rows.repeat(metadata.value_lengths()),
            NUM_STATISTICS + meta_buckets,
            np.ones(len(meta_buckets)),
        ),
        (doc_indices, NUM_STATISTICS + METADATA_BUCKETS + buckets, weights),
    ]
    rows, features, values = map(np.concatenate, zip(*coo_blocks))
    order = rows.argsort(kind="stable")
    offsets = np.append(0, np.cumsum(np.bincount(rows, minlength=n_docs)))
    return SparseRows(
        offsets, features[order].astype(np.int16), values[order].astype(np.float32)
    )


@dataclass
class FactorisationMachine:
    """Model parameters. `factors` has one column per feature; `centres` and `scales` standardise inputs."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    centres: np.ndarray
    scales: np.ndarray

    def standardised(self, rows: SparseRows) -> SparseRows:
        values = (rows.values - self.centres[rows.features]) / self.scales[
            rows.features
        ]
        return rows._replace(values=values.clip(-1, 1))

    def _terms(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled_factors = self.factors.take(rows.features, axis=1) * rows.values
        factor_sums = rows.sums(scaled_factors)
        pairwise = (
            (factor_sums**2).sum(axis=0) - rows.sums((scaled_factors**2).sum(axis=0))
        ) / 2
        linear = self.bias + rows.sums(self.weights[rows.features] * rows.values)
        return linear + pairwise, scaled_factors, factor_sums

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted log-odds for standardised rows."""
        return self._terms(rows)[0]

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the bias, weight and factor gradients of the mean log loss on standardised rows."""
        log_odds, scaled_factors, factor_sums = self._terms(rows)
        errors = (sigmoid(log_odds) - labels) / len(labels)
        lengths = np.diff(rows.offsets)
        entry_grads = errors.repeat(lengths) * rows.values
        other_sums = factor_sums.repeat(lengths, axis=1) - scaled_factors
        grads = [
            np.bincount(rows.features, entry_grads * coef, NUM_FEATURES)
            for coef in (1, *other_sums)
        ]
        return [errors.sum(keepdims=True), grads[0], np.array(grads[1:])]


def _init_model(
    rows: SparseRows, labels: np.ndarray, rank: int, rng: np.random.Generator
) -> FactorisationMachine:
    centres = np.zeros(NUM_FEATURES, np.float32)
    scales = np.ones(NUM_FEATURES, np.float32)
    factors = np.zeros((rank, NUM_FEATURES), np.float32)
    if len(labels):
        statistics = rows.values[rows.features < NUM_STATISTICS].reshape(
            -1, NUM_STATISTICS
        )
        centres[:NUM_STATISTICS] = statistics.mean(axis=0)
        scales[:NUM_STATISTICS] = _STATISTIC_LIMIT * (statistics.std(axis=0) + 0.01)
        factors += rng.normal(0, 0.01, factors.shape)
    bias = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
    return FactorisationMachine(
        bias, np.zeros(NUM_FEATURES, np.float32), factors, centres, scales
    )


def fit_factorisation_machine(
    rows: SparseRows, labels: np.ndarray, rank: int, steps: int, seed: int
) -> FactorisationMachine:
    """Minimise the log loss with mini-batch AdaGrad. With no training rows, every score is 0.5."""
    rng = np.random.default_rng(seed)
    model = _init_model(rows, labels, rank, rng)
    params = [model.bias, model.weights, model.factors]
    squared_grad_sums = [np.full(param.shape, 1e-3) for param in params]
    for _ in range(steps if len(labels) else 0):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        gradients = model.gradients(model.standardised(rows.take(batch)), labels[batch])
        for param, gradient, squared_grad_sum in zip(
            params, gradients, squared_grad_sums
        ):
            gradient += _L2_PENALTY * param
            squared_grad_sum += gradient**2
            param -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return model


def _metadata_buckets(metadata: Sequence[Column | str]) -> Column:
    """Hash each value, including null, to a categorical bucket, salted by its column index."""
    hashes = (F.xxhash64(F.lit(index), column) for index, column in enumerate(metadata))
    return F.array(
        *(F.pmod(hashed, F.lit(METADATA_BUCKETS)) for hashed in hashes)
    ).cast("array<int>")


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted factorisation machine and the `metadata` columns it was trained with."""

    machine: FactorisationMachine
    metadata: Sequence[Column | str]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability of label 1, for every row.

        Null and empty texts are scored as texts with no words. The id does not affect the score.
        """
        model = self.machine

        @F.arrow_udf("double")
        def score_udf(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            batches = (
                _extract_features(texts[chunk], metadata[chunk])
                for chunk in chunk_texts(texts)
            )
            log_odds = [model.log_odds(model.standardised(batch)) for batch in batches]
            return pa.array(sigmoid(np.concatenate(log_odds)), pa.float64())

        score = score_udf(sanitized_text(), _metadata_buckets(self.metadata))
        return docs.select("doc_id", score.alias("score"))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    max_training_rows: int = 8000,
    rank: int = 8,
    steps: int = 600,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier on the full text of at most `max_training_rows` documents.

    Documents are selected by `sample_labelled_documents` and deduplicated by id. `metadata` lists
    columns of `docs`, or expressions over them, to use as categorical features. A row's features
    take at most 50 KB regardless of text length.
    """

    @F.arrow_udf("features array<smallint>, values array<float>")
    def features_udf(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        batches = []
        for chunk in chunk_texts(texts):
            offsets, *arrays = _extract_features(texts[chunk], metadata[chunk])
            list_arrays = [
                pa.ListArray.from_arrays(offsets.astype(np.int32), array)
                for array in arrays
            ]
            batches.append(
                pa.StructArray.from_arrays(list_arrays, ["features", "values"])
            )
        return pa.concat_arrays(batches)

    inputs = docs.select(
        "doc_id", "text", _metadata_buckets(metadata).alias("metadata")
    )
    sample = (
        sample_labelled_documents(inputs, labels, max_training_rows)
        .select(
            "doc_id", "label", features_udf(sanitized_text(), "metadata").alias("row")
        )
        .groupBy("doc_id", "label")
        .agg(F.min("row").alias("row"))
        .select("doc_id", "label", "row.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features, values = (
        sample[name].combine_chunks() for name in ("features", "values")
    )
    offsets = np.append(0, np.cumsum(features.value_lengths().to_numpy()))
    rows = SparseRows(
        offsets, features.flatten().to_numpy(), values.flatten().to_numpy()
    )
    model = fit_factorisation_machine(
        rows, sample["label"].to_numpy(), rank, steps, seed
    )
    return QualityClassifier(model, metadata)
