"""Integration tests for the jobs and the pipeline on the sample corpus."""

import html
import re
import subprocess
import sys

import duckdb
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from dealtape.llm import (
    decontamination,
    derivatives,
    jobs,
    quality_rules,
    simhash,
    surrogates,
)
from dealtape.llm.__main__ import main
from dealtape.llm.corpus import read_table
from dealtape.session import session_settings
from dealtape.storage import materialize
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_prose,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.threads import side_by_side

SCORES_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
EXPECTED_SCHEMAS = {
    jobs.shared_line_report: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    jobs.near_duplicate_report: "doc_id:bigint,fingerprint:string,component_id:bigint",
    jobs.contamination_report: "doc_id:bigint,contaminated:boolean",
    jobs.pseudonymised_documents: "doc_id:bigint,text:string",
    jobs.quality_scores: SCORES_SCHEMA,
    jobs.toxicity_scores: SCORES_SCHEMA,
    jobs.quality_rule_report: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    jobs.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    jobs.mix_report: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
}


@pytest.fixture(scope="session")
def corpus(samples):
    return str(samples / "sf0.01")


def read_document_texts(spark, corpus):
    return collect_rows(read_table(spark, corpus, "documents").select("doc_id", "text"))


@pytest.mark.parametrize("job", jobs.JOBS)
@side_by_side
def test_job_returns_expected_schema_and_one_row_per_input_row(
    request, spark, corpus, job
):
    result_df = job(spark, corpus)
    assert result_df.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[job]}")
    input_df = read_table(
        spark, corpus, "pages" if job is jobs.page_texts else "documents"
    )
    assert sorted(row[0] for row in result_df.collect()) == sorted(
        row[0] for row in input_df.collect()
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.shared_line_report, "shared_line_report"),
        (jobs.quality_rule_report, "base_quality_measures"),
    ],
)
def test_job_matches_reference_sql(spark, corpus, job, name):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        expected = conn.sql(jobs.reference_sql(name))
        assert_same_rows(
            job(spark, corpus).select(expected.columns), expected.fetchall()
        )


def test_near_duplicates_match_brute_force(spark, corpus):
    groups = brute_force.find_near_duplicates(read_document_texts(spark, corpus))
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert_same_rows(jobs.near_duplicate_report(spark, corpus), expected)


def test_contamination_report_flags_documents_containing_benchmark_items(spark, corpus):
    items = [row.text for row in read_table(spark, corpus, "benchmark").collect()]
    expected = [
        (n, any(item in text for item in items))
        for n, text in read_document_texts(spark, corpus)
    ]
    assert_same_rows(jobs.contamination_report(spark, corpus).drop("matches"), expected)


def test_pseudonymisation_replaces_pii(spark, corpus):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|\b[0-9a-f]{40}\b"
    )
    original_texts = dict(read_document_texts(spark, corpus))
    output_rows = jobs.pseudonymised_documents(spark, corpus).collect()
    assert all(
        (row.text == original_texts[row.doc_id]) == (row.n_replaced == 0)
        for row in output_rows
    )
    original_pii = set(pii_pattern.findall(" ".join(original_texts.values())))
    surrogate_pii = set(pii_pattern.findall(" ".join(row.text for row in output_rows)))
    assert (
        len(original_pii) == len(surrogate_pii) > 50
        and not original_pii & surrogate_pii
    )


def test_page_texts_match_article_elements(spark, corpus):
    def extract_article_text(page):
        fragments = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(x).split()) for x in fragments))
        )

    pages = read_table(spark, corpus, "pages").collect()
    expected = [(row.page_id, extract_article_text(row.html)) for row in pages]
    assert_same_rows(jobs.page_texts(spark, corpus).select("page_id", "text"), expected)


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, corpus):
    long_line = generate_prose(2000, "near", line_words=2000)
    item = read_table(spark, corpus, "benchmark").first().text
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, f"{generate_prose(48, 10)}\n{generate_prose(24, 'shared')}"),
        (11, f"{generate_prose(48, 11)}\n{generate_prose(24, 'shared')}", None),
        (12, long_line),
        (13, f"{long_line} More."),
        (14, f"{generate_prose(48, 14)} {item}"),
        *[(15, generate_prose(48, 15))] * 2,
        (None, generate_prose(48, 16)),
    ]
    expected_ids_by_stage = [
        [7, 10, 11, 12, 13, 14, 15, 15, None],
        [7, 10, 11, 12, 13, 14, 15, 15, None],
        [7, 10, 11, 12, 14, 15, None],
        [7, 10, 11, 12, 15, None],
    ]
    docs = input_df = documents(spark, rows, clashing=True)
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        docs = materialize(stage(spark, docs, corpus), name)
        assert docs.dtypes == input_df.dtypes
        assert_same_rows(docs.select("doc_id"), [(doc_id,) for doc_id in expected_ids])
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus)
    assert {row.text for row in mixed_df.filter("doc_id = 11").collect()} == {
        generate_prose(48, 11)
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
@side_by_side
def test_stage_handles_empty_input_and_all_null_rows(request, spark, corpus, stage):
    empty_df = documents(spark, [])
    assert stage(spark, empty_df, corpus).collect() == []
    nulls_df = spark.createDataFrame(
        [(None,) * len(empty_df.columns)] * 2, empty_df.schema
    )
    assert len(stage(spark, nulls_df, corpus).collect()) <= 2


def test_pipeline_output_is_deduplicated_and_decontaminated(spark, corpus):
    mixed_rows = corpus_pipeline.run_pipeline(spark, corpus).collect()
    texts_by_id = {row.doc_id: row.text for row in mixed_rows}
    items = [row.text for row in read_table(spark, corpus, "benchmark").collect()]
    contaminated_ids = {
        n
        for n, text in read_document_texts(spark, corpus)
        if any(item in text for item in items)
    }
    assert len(texts_by_id) > 600 and not contaminated_ids & texts_by_id.keys()
    assert not any(
        n_dropped
        for _, _, n_dropped, _ in brute_force.remove_shared_lines(texts_by_id.items())
    )
    assert all(
        doc_id == component_id
        for doc_id, _, component_id in brute_force.find_near_duplicates(
            texts_by_id.items()
        )
    )
    assert (
        len({(row.doc_id, row.mix_epoch) for row in mixed_rows})
        == len(mixed_rows)
        > len(texts_by_id)
    )


# Line dedup bitmaps need no extra shuffle: their aggregation already partitions by the join key.
@pytest.mark.parametrize(("stage", "shuffles"), list(enumerate([0, 1, 2, 0, 2])))
def test_stage_shuffles_each_side_of_document_join_once(spark, corpus, stage, shuffles):
    docs = read_table(spark, corpus, "documents")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(corpus_pipeline.STAGES[stage][1](spark, docs, corpus))
    assert plan.count("Exchange hashpartitioning(row_key") == shuffles
    assert plan.count("FileScan parquet [doc_id") == 1 and "Cartesian" not in plan


def test_cli_writes_job_output(spark, corpus, tmp_path):
    main(["page_texts", corpus, str(tmp_path / "texts")])
    output_df = spark.read.parquet(str(tmp_path / "texts"))
    assert output_df.count() == read_table(spark, corpus, "pages").count()


def test_executor_code_unpickles_without_package_installed(tmp_path):
    executor_callables = [
        decontamination.BenchmarkIndex,
        derivatives._parse_payload,
        quality_rules._compute_metrics,
        simhash._find_spanning_edges,
        surrogates.propose,
    ]
    unpickle_script = "import pickle, sys; sys.modules['dealtape'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(executor_callables)
    subprocess.run(
        [sys.executable, "-c", unpickle_script], input=pickled, cwd=tmp_path, check=True
    )
