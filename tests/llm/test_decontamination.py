"""Tests that benchmark passages are detected at the target recall with no false positives."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealtape.llm.cgk import HashFamily, hashes_to_symbols, find_best_match_end
from dealtape.llm.corpus import TABLE_SCHEMAS
from dealtape.llm.decontamination import (
    BenchmarkIndex,
    SearchConfig,
    decontaminate,
    find_benchmark_passages,
)
from tests.llm.brute_force import edit_distances
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_prose,
    words,
)
from tests.support.compare import assert_same_rows

BENCHMARK_ITEMS = [
    words(length, f"item {length}") for length in [*range(8, 70), 130, 300]
]


def apply_random_edits(item, n_edits, rng):
    segments = [[word] for word in item]
    for i in rng.sample(range(len(item)), n_edits):
        segments[i] = rng.choice([[], ["other"], [item[i], "added"]])
    return [word for segment in segments for word in segment]


def build_index(config):
    items = {
        "item_id": list(range(len(BENCHMARK_ITEMS))),
        "text": [" ".join(item) for item in BENCHMARK_ITEMS],
    }
    return BenchmarkIndex(pa.table(items), config)


def make_contaminated_docs(edit_rate, n_copies):
    rng = random.Random(edit_rate)
    return [
        (
            item_id,
            words(rng.randrange(30), n)
            + apply_random_edits(item, int(edit_rate * len(item)), rng),
        )
        for item_id, item in enumerate(BENCHMARK_ITEMS)
        for n in range(n_copies)
    ]


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70), st.lists(st.integers(0, 3))
)
@settings(deadline=None)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    distances = edit_distances(pattern, text, anywhere=True)
    assert find_best_match_end(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_cgk_embedding_emits_symbols_in_order_then_padding():
    window = hashes_to_symbols(np.random.default_rng(0).integers(1 << 32, size=(1, 20)))
    embeddings = HashFamily.draw(20, 30, np.random.default_rng(1)).embed(window)
    for walk in embeddings[:, :, 0].T:
        visited = list(dict.fromkeys(walk))
        assert 5 < len(visited) and visited == [*window[0], 0][: len(visited)]


@pytest.mark.parametrize(("rate", "recall"), [(0, 1), (0.1, 0.99), (0.2, 0.95)])
def test_recall_on_injected_benchmark_items(rate, recall):
    docs = make_contaminated_docs(rate, 10)
    doc_matches = build_index(SearchConfig()).matches(
        pa.array([" ".join(text) for _, text in docs])
    )
    detected = [
        item_id in [match[0] for match in matches]
        for (item_id, _), matches in zip(docs, doc_matches)
    ]
    assert np.mean(detected) >= recall


@pytest.mark.parametrize("length", [*range(5, 21), *range(25, 75, 5)])
def test_recall_at_max_edit_distance_for_each_item_length(length):
    rng = random.Random(length)
    items = [words(length, f"{length} {n}") for n in range(100)]
    table = pa.table(
        {"item_id": range(100), "text": [" ".join(item) for item in items]}
    )
    texts = [
        " ".join(
            words(n % 3, n)
            + apply_random_edits(item, length // 5, rng)
            + words(n % 7, f"after {n}")
        )
        for n, item in enumerate(items * 8)
    ]
    doc_matches = BenchmarkIndex(table, SearchConfig()).matches(pa.array(texts))
    assert (
        np.mean(
            [
                n % 100 in [match[0] for match in matches]
                for n, matches in enumerate(doc_matches)
            ]
        )
        >= 0.95
    )


def test_matches_report_exact_distance_and_span():
    texts = [
        " ".join(text)
        for rate in (0.15, 0.3)
        for _, text in make_contaminated_docs(rate, 1)
    ]
    doc_matches = build_index(SearchConfig()).matches(pa.array(texts))
    assert 60 < sum(map(len, doc_matches)) < 100
    for text, matches in zip(texts, doc_matches):
        for item_id, start, end, distance in matches:
            item = BENCHMARK_ITEMS[item_id]
            assert (
                distance
                == min(edit_distances(item, text.split(), True))
                <= 0.2 * len(item)
            )
            assert distance == edit_distances(item, text[start:end].split(), False)[-1]


def test_window_pruning_does_not_change_matches():
    texts = pa.array([" ".join(text) for _, text in make_contaminated_docs(0.1, 3)])
    unpruned_index = build_index(SearchConfig(skip_hopeless_windows=False))
    assert build_index(SearchConfig()).matches(texts) == unpruned_index.matches(texts)


@pytest.mark.parametrize("block_chars", [500, 4_000_000])
def test_handles_edge_case_documents_and_items(spark, block_chars):
    prose_item = generate_prose(30, "first")
    cjk_item = "敏捷的棕色狐狸跳过了懒狗"
    items = [
        (1, prose_item),
        (1, prose_item),
        (2, cjk_item),
        (3, None),
        (4, " ?! "),
        (5, generate_prose(40, "absent")),
    ]
    benchmark = spark.createDataFrame(items, TABLE_SCHEMAS["benchmark"])
    uppercase_item = re.sub(r"\W+", " | ", prose_item.upper()).strip(" |")
    rows = [(n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (20, prose_item),
        (20, prose_item),
        (None, f"\U0001f600 {uppercase_item}"),
        (21, f"{EDGE_CASE_TEXTS[-1]} 他说{cjk_item}然后 {prose_item}"),
        (22, prose_item[: len(prose_item) // 2]),
        (23, prose_item[len(prose_item) // 2 :]),
    ]
    docs = documents(spark, rows, clashing=True)
    config = SearchConfig(block_chars=block_chars)
    matches_df = find_benchmark_passages(docs, benchmark, config)
    assert matches_df.count() == len(rows)
    offset = len(EDGE_CASE_TEXTS[-1]) + 3
    expected = [(20, 1, 0, len(prose_item) - 1, 0)] * 2 + [
        (None, 1, 2, 2 + len(uppercase_item), 0),
        (21, 2, offset, offset + 12, 0),
        (21, 1, offset + 15, offset + 14 + len(prose_item), 0),
    ]
    assert_same_rows(matches_df.selectExpr("doc_id", "inline(matches)"), expected)

    clean_df = decontaminate(docs, benchmark, config)
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(
        clean_df.select("doc_id"),
        [(n,) for n in (*range(len(EDGE_CASE_TEXTS)), 22, 23)],
    )
    assert (
        "Exchange" not in get_executed_plan(clean_df)
        and get_executed_plan(clean_df).count("EvalPython") == 1
    )


def test_handles_empty_tables(spark):
    benchmark = spark.createDataFrame(
        [(1, generate_prose(20, 0))], TABLE_SCHEMAS["benchmark"]
    )
    assert find_benchmark_passages(documents(spark, []), benchmark).isEmpty()
    docs = documents(spark, [(1, generate_prose(20, 0))])
    assert decontaminate(docs, benchmark.limit(0)).count() == 1
    assert (
        decontaminate(docs, benchmark.selectExpr("item_id", "'' AS text")).count() == 1
    )
