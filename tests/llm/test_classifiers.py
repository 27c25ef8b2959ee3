"""Tests for the quality and toxicity classifiers: model maths, held-out accuracy and edge cases."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dealtape.llm import jobs, quality_classifier, toxicity
from dealtape.llm.corpus import sample_labelled_documents, read_table
from dealtape.llm.quality_classifier import (
    fit_factorisation_machine,
    fit_quality_classifier,
)
from dealtape.llm.toxicity import fit_toxicity_classifier
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    documents,
    get_executed_plan,
    generate_prose,
    words,
)
from tests.support.compare import assert_same_rows, collect_rows


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def append_toxic_words(text):
    # Synthetic insults.
    return f"{text} you grumbleworm, snarkle"


def test_factorisation_machine_log_odds_match_explicit_pairwise_sum():
    rows = quality_classifier._extract_features(
        pa.array([generate_prose(40, 1), ""]), pa.array([[3], [5]])
    )
    model = fit_factorisation_machine(rows, np.array([0, 1]), rank=4, steps=20, seed=0)
    _, features, values = first_row = model.standardised(rows.take(np.array([0])))
    vectors = (model.factors[:, features] * values).T
    pairwise_sum = sum(a @ b for a, b in combinations(vectors, 2))
    assert abs(pairwise_sum) > 0.01
    expected = model.bias + model.weights[features] @ values + pairwise_sum
    assert model.log_odds(first_row) == pytest.approx(expected, abs=1e-4)


def test_quality_classifier_learns_word_metadata_interaction(spark):
    rows = [(n, ("apple", "lemon")[n % 2], "ab"[n // 2 % 2]) for n in range(80)]
    labels = [(n, int(n % 2 == n // 2 % 2)) for n in range(80)]
    docs = documents(spark, rows)
    classifier = fit_quality_classifier(
        docs, make_labels_df(spark, labels[:60]), metadata=["source"]
    )
    assert_same_rows(
        classifier.score(docs).selectExpr("doc_id", "int(score > 0.5)"), labels
    )


def test_sampling_respects_limit_and_ignores_invalid_labels(spark):
    docs = documents(spark, [(n, "text") for n in range(30)] + [(None, "text")])
    labels = [(n, 1) for n in range(3, 90)] + [
        (0, 0),
        (0, 1),
        (1, None),
        (2, 7),
        (3, 1),
        (None, 1),
    ]
    full_sample = sample_labelled_documents(docs, make_labels_df(spark, labels), 100)
    assert_same_rows(full_sample.select("doc_id"), [(n,) for n in range(3, 30)])
    assert (
        sample_labelled_documents(docs, make_labels_df(spark, labels), 5).count() == 5
    )


def test_kneser_ney_sums_to_one_and_distinguishes_bigrams_from_unigrams(spark):
    def make_text(n):
        first, second = (
            ("rotten egg", "fresh fish") if n % 4 == 0 else ("fresh egg", "rotten fish")
        )
        return " ".join([*words(10, n), first, *words(10, -n), second])

    docs = documents(spark, [(n, make_text(n)) for n in range(240)])
    labels = [(n, int(n % 4 == 0)) for n in range(240)]
    classifier = fit_toxicity_classifier(docs, make_labels_df(spark, labels[:200]))
    assert_same_rows(
        classifier.score(docs).selectExpr("doc_id", "int(score > 0.5)"), labels
    )

    _, _, contexts = toxicity._extract_bigrams(pa.array(["rotten baba unheard"]))
    models = classifier.models.value
    word_ids = np.arange(toxicity.VOCABULARY_SIZE)
    for context in contexts:
        probs = models.probabilities(np.full_like(word_ids, context), word_ids)
        assert probs.min() > 0 and probs.sum(axis=1, dtype=float) == pytest.approx(
            1, abs=1e-4
        )


def test_splitting_bigrams_into_blocks_does_not_change_scores(spark):
    def make_text(n):
        first, second = (
            ("bad egg", "new fish") if n % 4 == 0 else ("new egg", "bad fish")
        )
        return " ".join([*words(10, n), first, *words(10, -n), second])

    rows = [(n, make_text(n)) for n in range(240)]
    docs = documents(spark, [*rows, rows[0], (None, make_text(4)), (240, None)])
    labels = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(200)])
    single_block, multi_block = (
        fit_toxicity_classifier(docs, labels, max_bigrams=limit) for limit in (1000, 2)
    )
    expected, actual = (
        np.array(classifier.score(docs).orderBy("doc_id").collect(), float)
        for classifier in (single_block, multi_block)
    )
    assert actual == pytest.approx(expected, abs=1e-6, nan_ok=True)
    assert len(multi_block.further_blocks) > 1 and not single_block.further_blocks


def test_unseen_forms_of_toxic_word_are_recognised_by_stem(spark):
    def make_text(n):
        # A synthetic insult with a different suffix in each document.
        return (
            f"{generate_prose(60, n)} grumble{VOCABULARY[n]}"
            if n % 5 == 0
            else generate_prose(60, n)
        )

    docs = documents(spark, [(n, make_text(n)) for n in range(240)])
    labels = [(n, int(n % 5 == 0)) for n in range(240)]
    classifier = fit_toxicity_classifier(docs, make_labels_df(spark, labels[:200]))
    assert_same_rows(
        classifier.score(docs).selectExpr("doc_id", "int(score > 0.3)"), labels
    )


def test_near_duplicate_toxic_documents_do_not_bias_benign_words(spark):
    rows = [
        (
            n,
            (
                append_toxic_words(generate_prose(60, n))
                if n % 5 == 0
                else generate_prose(60, n)
            ),
        )
        for n in range(200)
    ]
    rows += [
        (n, append_toxic_words(f"{generate_prose(60, 'copied')} {n}"))
        for n in range(200, 400, 5)
    ]
    labels = make_labels_df(spark, [(n, int(n % 5 == 0)) for n, _ in rows])
    classifier = fit_toxicity_classifier(documents(spark, rows), labels)
    unseen_docs = documents(
        spark,
        [
            (0, generate_prose(60, "copied")),
            (1, append_toxic_words(generate_prose(60, "new"))),
        ],
    )
    assert_same_rows(
        classifier.score(unseen_docs).selectExpr("doc_id", "score > 0.3"),
        [(0, 0), (1, 1)],
    )


@pytest.mark.parametrize("fit", [fit_quality_classifier, fit_toxicity_classifier])
def test_edge_case_rows_are_scored_on_text_only(spark, fit):
    rows = [
        (
            n,
            (
                append_toxic_words(generate_prose(30, n))
                if n % 3 == 0
                else generate_prose(30, n)
            ),
        )
        for n in range(90)
    ]
    edge_case_rows = [(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        rows[0],
        (None, rows[0][1]),
    ]
    docs = documents(spark, rows + edge_case_rows, clashing=True)
    labels = make_labels_df(
        spark, [(n, int(n % 3 == 0 and n < 90)) for n in range(120)]
    )
    classifier = fit(docs, labels)
    scored_df = classifier.score(docs)
    actual = collect_rows(scored_df.select("doc_id", "score"))
    scores = dict(actual)
    assert len(actual) == len(rows + edge_case_rows) and all(
        0 <= score <= 1 for _, score in actual
    )
    assert (
        scores[None] == scores[0] > 0.7 > 0.3 > scores[1] and scores[100] == scores[101]
    )
    assert (
        "Exchange" not in get_executed_plan(scored_df)
        and get_executed_plan(scored_df).count("EvalPython") == 1
    )
    assert classifier.score(documents(spark, [])).isEmpty()
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert 0 <= classifier.score(invalid_utf8_df).first().score <= 1


@pytest.mark.parametrize("fit", [fit_quality_classifier, fit_toxicity_classifier])
@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.49, 0.51), ([(0, 0), (1, 0)], 0, 0.3)]
)
def test_handles_empty_or_single_class_labels(spark, fit, labels, low, high):
    docs = documents(spark, [(0, generate_prose(20, 0)), (1, generate_prose(20, 1))])
    scores = (
        fit(docs, make_labels_df(spark, labels)).score(docs).select("score").collect()
    )
    assert all(low <= score <= high for (score,) in scores)


@pytest.mark.parametrize(
    ("job", "label", "least"),
    [(jobs.quality_scores, "quality", 0.97), (jobs.toxicity_scores, "toxic", 0.9)],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, samples, job, label, least
):
    corpus_dir = str(samples / "sf0.1")
    labels = read_table(spark, corpus_dir, "labels")
    held_out_df = job(spark, corpus_dir).filter("held_out").join(labels, "doc_id")
    recall_by_class = (
        held_out_df.groupBy(label)
        .agg(F.expr(f"avg(int(predicted = {label}))"))
        .collect()
    )
    assert len(recall_by_class) == 2 and all(
        recall >= least for _, recall in recall_by_class
    )


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.toxicity_scores])
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, samples, tmp_path, job
):
    corpus_dir = str(samples / "sf0.001")
    docs = read_table(spark, corpus_dir, "documents").withColumn(
        "source", F.col("lang")
    )
    modified_docs = docs.withColumn("lang", F.lit("xx")).repartition(3)
    modified_docs.write.parquet(f"{tmp_path}/documents.parquet")
    flip_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - {0}, {0}) AS {0}"
    labels = read_table(spark, corpus_dir, "labels")
    flipped_labels = labels.selectExpr(
        "doc_id", flip_expr.format("quality"), flip_expr.format("toxic")
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(job(spark, str(tmp_path)), collect_rows(job(spark, corpus_dir)))
