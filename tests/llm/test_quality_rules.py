"""Tests for the base quality metrics and CRF sequence labelling of lines."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealtape.llm import crf, jobs
from dealtape.llm.corpus import read_table
from dealtape.llm.crf import UNKNOWN_LABEL, LinearChainCRF, fit_crf
from dealtape.llm.quality_rules import (
    PRIOR,
    drop_low_quality,
    fit_line_model,
    evaluate_documents,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_prose,
    words,
)
from tests.support.compare import assert_same_rows

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def make_random_crf(seed, sequence_length):
    rng = np.random.default_rng(seed)
    return LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2))), rng.normal(
        size=(sequence_length, 3)
    )


def compute_feature_counts(features, labels):
    transition_counts = np.bincount(
        [2 * a + b for a, b in pairwise(labels)], minlength=4
    )
    return np.concatenate([np.array(labels) @ features, transition_counts])


def score_labels(model, features, labels):
    return compute_feature_counts(features, labels) @ np.concatenate(
        [model.weights, model.transitions.ravel()]
    )


@pytest.mark.parametrize("seed", range(12))
def test_viterbi_finds_highest_scoring_labelling(seed):
    model, features = make_random_crf(seed, 1 + seed % 8)
    labellings = product([False, True], repeat=len(features))
    assert model.viterbi(features) == list(
        max(labellings, key=lambda y: score_labels(model, features, y))
    )


def test_forward_backward_matches_exhaustive_enumeration():
    model, features = make_random_crf(0, 7)
    valid_labellings = [
        labels
        for labels in product([0, 1], repeat=5)
        if labels[1] == 0 and labels[4] == 1
    ]
    potentials = np.exp(
        [score_labels(model, features[:5], labels) for labels in valid_labellings]
    )
    expected = np.average(
        [compute_feature_counts(features[:5], y) for y in valid_labellings],
        axis=0,
        weights=potentials,
    )
    partial_labels = np.array(
        [
            UNKNOWN_LABEL,
            0,
            UNKNOWN_LABEL,
            UNKNOWN_LABEL,
            1,
            UNKNOWN_LABEL,
            UNKNOWN_LABEL,
        ]
    )[:, None]
    actual = crf._expected_counts(
        model, features[:, None], np.arange(7)[:, None] < 5, partial_labels
    )
    assert actual == pytest.approx(expected)


def test_crf_learns_from_partially_labelled_sequences():
    rng = np.random.default_rng(0)
    true_labels = (rng.random((300, 12)) < 0.1).cumsum(axis=1) % 2
    features = (2 * true_labels - 1 + rng.normal(size=true_labels.shape))[..., None]
    partial_labels = np.where(
        rng.random(true_labels.shape) < 0.5, true_labels, UNKNOWN_LABEL
    )
    model = fit_crf(
        list(zip(features, partial_labels))[:200],
        LinearChainCRF(np.zeros(1), np.zeros((2, 2))),
    )
    crf_accuracy = np.mean(
        [model.viterbi(sequence) for sequence in features[200:]] == true_labels[200:]
    )
    assert (
        crf_accuracy > np.mean((features[200:, :, 0] > 0) == true_labels[200:]) + 0.05
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "a",
        "b",
        "B",
        "é#",
        "<|>",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)]
    five_gram = "a b c d e"
    texts += [
        five_gram,
        five_gram,
        "a b c",
        "d e",
        "a " * 5,
        "a " * 6,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{five_gram} {' '.join(map(str, range(count)))} {five_gram}"
        for count in (39, 40)
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, five_gram)]
    evaluated_df = evaluate_documents(documents(spark, rows, clashing=True), PRIOR)
    expected = [
        (doc_id, *brute_force.compute_base_metrics(text)) for doc_id, text in rows
    ]
    assert_same_rows(evaluated_df.select("doc_id", *BASE_METRIC_COLUMNS), expected)
    assert evaluated_df.filter("kept AND base_failed OR kept IS NULL").isEmpty()


def test_filters_by_content_ratio_and_labels_ambiguous_lines_from_context(spark):
    # Several kinds of synthetic low-quality text.
    def make_nav_menu(seed):
        return " | ".join(words(9, seed))

    low_quality_texts = [
        "\n".join(make_nav_menu(n) for n in range(5)),
        "!! ".join(words(40, 1)).upper(),
        " ".join(word for word in words(12, 2) for _ in range(4)),
        " ".join(str(n * 7919) for n in range(40)),
        f"{make_nav_menu(5)}\n{make_nav_menu(6)}\nNews\n{make_nav_menu(7)}\n{generate_prose(8, 3)}",
    ]
    high_quality_texts = [
        f"{generate_prose(24, 4)}\nNews\n{generate_prose(24, 5)}\n{make_nav_menu(8)}\nAll rights reserved.",
        *(generate_prose(60, n) for n in range(30)),
    ]
    docs = documents(
        spark, enumerate(low_quality_texts + high_quality_texts), clashing=True
    )
    model = fit_line_model(docs)
    assert not np.allclose(model.weights, PRIOR.weights)
    evaluated_rows = evaluate_documents(docs, model).orderBy("doc_id").collect()
    assert not any(row.base_failed for row in evaluated_rows)
    assert evaluated_rows[4].is_content == [False, False, False, False, True]
    assert evaluated_rows[5].is_content == [True, True, True, False, False]

    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(
        filtered_df.select("text"), [(text,) for text in high_quality_texts]
    )
    assert (
        "Exchange" not in get_executed_plan(filtered_df)
        and get_executed_plan(filtered_df).count("measure(") == 1
    )


def test_filter_decisions_agree_with_unseen_labels(spark, samples):
    corpus_dir = str(samples / "sf0.1")
    evaluated_df = jobs.quality_rule_report(spark, corpus_dir).filter("NOT base_failed")
    labelled_df = evaluated_df.join(read_table(spark, corpus_dir, "labels"), "doc_id")
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert keep_rates[0] < 0.02 and keep_rates[1] > 0.99


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_corpus_without_lines(spark, rows):
    docs = documents(spark, rows)
    assert fit_line_model(docs) is PRIOR
    assert drop_low_quality(docs, PRIOR).isEmpty()
