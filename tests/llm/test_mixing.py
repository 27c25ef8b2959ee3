"""Tests for source mixing against a reference implementation of weighted fair queueing."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealtape.llm import mixing
from dealtape.llm.corpus import row_key
from dealtape.llm.jobs import standard_mix
from dealtape.llm.mixing import mix_sources, weights_by_name
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, get_executed_plan
from tests.support.compare import assert_same_rows, collect_rows

SOURCES = ["hot"] * 4 + ["", "Z", "a", "é", "\uffff", "\U0001f600", None]


def make_sample_rows():
    rng = random.Random(3)
    return [(n, "w " * rng.randrange(60), rng.choice(SOURCES)) for n in range(400)]


def source_sizes(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(brute_force.split_words(text))
    return sizes


@pytest.mark.parametrize("range_bits", [1, 12])
def test_mix_order_matches_single_queue_regardless_of_range_bits(
    spark, monkeypatch, range_bits
):
    monkeypatch.setattr(mixing, "RANGE_BITS", range_bits)
    docs = documents(spark, make_sample_rows())
    sizes = source_sizes(make_sample_rows())
    weights = brute_force.source_weights(sizes)
    cumulative_sizes = Counter()
    queue = []
    for epoch in (1, 2):
        for row in docs.orderBy(
            F.xxhash64(F.lit(0), F.lit(epoch), row_key())
        ).collect():
            if size := len(row.text.split()):
                cumulative_sizes[row.source] += size
                tiebreaker = row.source is not None, row.source or "", row.doc_id
                queue.append(
                    (
                        cumulative_sizes[row.source] / weights[row.source],
                        *tiebreaker,
                        epoch,
                        size,
                    )
                )
    expected, position = [], 0
    for *_, doc_id, epoch, size in sorted(queue):
        if position + size <= 1.5 * sizes.total():
            expected.append((doc_id, epoch, position))
        position += size
    mixed_df = standard_mix(docs.repartition(5)).documents()
    assert (
        collect_rows(mixed_df.select("doc_id", "mix_epoch", "mix_position")) == expected
    )


def test_targets_and_sampled_word_counts_with_edge_case_rows(spark):
    rows = make_sample_rows() + [
        (500 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS[:-1])
    ]
    rows += [rows[5]] * 3 + [(None, "a b c", "hot"), (None, None, "wordless")]
    rows.append((600, "w " * 900, "a"))
    mix = standard_mix(documents(spark, rows, clashing=True))
    sizes = source_sizes(rows)
    targets = brute_force.source_targets(sizes, brute_force.source_weights(sizes))
    assert 2 < sum(targets[name] == 2 * sizes[name] for name in sizes) < len(sizes) - 2
    report_df = mix.report()
    expected = [
        (
            doc_id,
            len(brute_force.split_words(text)),
            sizes[source],
            float(targets[source]),
        )
        for doc_id, text, source in rows
    ]
    assert_same_rows(
        report_df.select("doc_id", "size", "source_size", "target"), expected
    )

    sampled_words = Counter()
    for row in report_df.collect():
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    assert all(abs(sampled_words[name] - targets[name]) <= 900 for name in sizes)
    mixed_df = mix.documents()
    assert (
        source_sizes(collect_rows(mixed_df.select("size", "text", "source")))
        == +sampled_words
    )
    assert mixed_df.columns == [*mix.docs.columns, "mix_epoch", "mix_position"]
    assert "Python" not in get_executed_plan(report_df) + get_executed_plan(
        mixed_df
    ) and "Arrow" not in get_executed_plan(report_df)


def test_source_proportions_match_weights_in_every_window(spark):
    docs = documents(spark, [(n, "w " * 10, "abc"[n % 3]) for n in range(600)])
    mix = mix_sources(docs, weights_by_name({"a": 3, "b": 1}), budget_share=0.4)
    source_order = [source for (source,) in mix.documents().select("source").collect()]
    assert len(source_order) == 240
    assert all(
        Counter(source_order[i : i + 20]) == {"a": 15, "b": 5}
        for i in range(0, 240, 20)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_mix_is_empty_when_corpus_has_no_words(spark, rows):
    mix = standard_mix(documents(spark, rows))
    assert_same_rows(mix.report().select("target", "taken"), [(0.0, 0)] * len(rows))
    assert mix.documents().isEmpty()
