"""Tests that line deduplication keeps a shared line only in the first document containing it."""

import random

import pytest

from dealtape.llm import line_dedup
from dealtape.llm.line_dedup import (
    apply_bitmaps,
    drop_duplicate_lines,
    build_keep_bitmaps,
    residual_passages,
)
from dealtape.session import session_settings
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, documents
from tests.support.compare import assert_same_rows

LINES = [
    "All rights reserved.",
    "\tALL RIGHTS RESERVED. \r",
    "\u00a0All rights reserved.",
    "École du soir",
    "école du soir",
    "ten chars!",
    " nine char ",
    "\U0001f600" * 9,
    "",
    *(f"a line that is number {n}" for n in range(40)),
]


def make_edge_case_rows():
    rng = random.Random(1)
    rows = [
        (n, "\n".join(rng.choices(LINES, k=rng.randrange(9))))
        for n in range(40, -20, -1)
    ]
    rows += [(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)]
    return [
        *rows,
        *rows[-20:-10],
        (-19, "\n".join(LINES)),
        (None, LINES[0]),
        (None, None),
    ]


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_matches_brute_force_regardless_of_arrow_batch_size(spark, batch_rows):
    docs = documents(spark, make_edge_case_rows(), clashing=True)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        deduped_df = apply_bitmaps(docs, build_keep_bitmaps(docs))
        actual = deduped_df.select("row.doc_id", "n_lines", "n_dropped", "kept_text")
        assert_same_rows(actual, brute_force.remove_shared_lines(make_edge_case_rows()))


def test_bitmap_stores_only_run_boundaries(spark):
    shared_line = "the same line again\n"
    rows = [
        (1, shared_line),
        (2, shared_line * 500 + "own\n" * 500 + shared_line + "own"),
    ]
    bitmaps_df = build_keep_bitmaps(documents(spark, rows)).select(
        "row_key.number", "keep_bitmap"
    )
    assert [tuple(row) for row in bitmaps_df.collect()] == [(2, [0, 500, 1000, 1001])]


def test_line_shared_by_all_documents_is_shuffled_once_per_task(spark):
    docs = documents(spark, [(n, "the same line again") for n in range(900)])
    flagged_df = line_dedup._flag_first_occurrences(line_dedup._line_hashes(docs, 10))
    assert flagged_df.filter("is_first").count() == docs.rdd.getNumPartitions()


def test_drop_duplicate_lines_preserves_rows_and_schema(spark):
    docs = documents(
        spark, [(1, LINES[0]), (2, f"{LINES[1]}\nown"), (3, None)], clashing=True
    )
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [(LINES[0], 20, "own"), ("own", 3, "own"), (None, None, "own")]
    assert_same_rows(deduped_df.select("text", "n_chars", "n_dropped"), expected)
    assert drop_duplicate_lines(documents(spark, [])).isEmpty()


def test_residual_passage_matches_quoted_text_after_dedup(spark):
    quoted = "\n".join(["one two three four", *LINES, "five six seven eight"])
    passages = [quoted, "too\nshort without this line\nnow", "stays whole " * 9, None]
    [(residual,)] = (
        residual_passages(documents(spark, enumerate(passages)))
        .select("text")
        .collect()
    )
    _, second_doc = brute_force.remove_shared_lines(
        [(n, f"{n} {quoted} {n}") for n in (1, 2)]
    )
    assert second_doc[-1] == f"2 {residual} 2"
