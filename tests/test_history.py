"""Tests for searching, migrating and expiring stored history."""

import re
import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dealtape.loads import load_batch
from dealtape.options import select_stages
from dealtape.plans import search, stores
from dealtape.session import session_settings
from dealtape.sinks.outputs import Outputs
from dealtape.sources.tables import read_queue_envelopes
from tests.support import expected
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.made_up import make_queue_row, make_envelopes_df, fix

MISSING_FEED_PATH = "/no/such/folder"


@pytest.fixture(scope="module")
def root(spark, odd, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("ingested"))
    outputs = Outputs(spark, output_dir, select_stages("index", "archive"))
    load_batch(read_queue_envelopes(spark, odd.folder), outputs)
    return output_dir


@pytest.mark.parametrize(
    "job",
    [search.search_documents, search.search_then_fetch, search.dashboard_top_terms],
)
def test_results_from_stored_outputs_match_raw_feed(spark, odd, root, tmp_path, job):
    shutil.copy(Path(odd.folder, "saved_searches.parquet"), tmp_path)
    files_before = set(Path(root).rglob("*"))
    assert_same_rows(
        job(spark, str(tmp_path), stored=root), getattr(expected, job.__name__)(odd)
    )
    assert set(Path(root).rglob("*")) == files_before


def test_stored_search_prunes_partitions_and_pushes_down_filters_without_python_udfs(
    spark, odd, root
):
    day = date(2024, 3, 1)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        hits_df = search.search_documents(spark, odd.folder, root, [day])
        plan = hits_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Python" not in plan and "raw_message" not in plan and "document#" not in plan
    )
    assert re.search(r"PartitionFilters: [^\]]*day#\d+ = 2024-03-01", plan)
    assert re.search(r"PushedFilters: [^\]]*GreaterThanOrEqual\(tag49,DESK1\)", plan)
    counts_df = search.activity_counts(spark, MISSING_FEED_PATH, root, [day])
    assert sum(row.messages for row in counts_df.collect()) == sum(
        m.day == day for m in odd.fix()
    )


@pytest.mark.parametrize(
    "options",
    [
        select_stages("index", "archive"),
        select_stages("tables", "archive"),
        select_stages("tables", "archive", table_format="text"),
    ],
    ids=["index", "tables", "text tables"],
)
def test_search_and_fetch_support_each_output_layout(spark, tmp_path, options):
    order = fix("D", (49, "DESK"))
    execution_report = fix("8")
    rows = [
        make_queue_row(1, "FIX", order),
        make_queue_row(2, "FIX", execution_report),
        make_queue_row(3, "XML", "<a/>"),
    ]
    load_batch(make_envelopes_df(spark, rows), Outputs(spark, str(tmp_path), options))
    hits_df = search.search_stored_history(
        spark, MISSING_FEED_PATH, ["desk", "xml"], stored=str(tmp_path)
    )
    expected_rows = [
        (1, "FIX", 1, order),
        (1, "FIX", 1, execution_report),
        (2, "XML_TXT", 1, "<a/>"),
    ]
    assert_same_rows(
        hits_df.select("search_id", "stream", "total_hits", "file_text"), expected_rows
    )


def test_searches_legacy_directories_in_place(spark, tmp_path):
    files = {
        "HIVE_XMLTXT/t1": "t1,a.txt,RAW,t1\nt2,b.txt,RAW,t2\n",
        "XML_TXT/t1(0)": "{A}=1",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(content)
    hits_df = search.search_stored_history(spark, str(tmp_path), ["raw"])
    expected_rows = [("t1", "/input/XML_TXT/t1(0)"), ("t2", None)]
    assert_same_rows(hits_df.select("id", "file_path"), expected_rows)


def test_migration_is_idempotent_and_populates_indexes(spark, odd, tmp_path):
    first_run_rows = collect_rows(
        stores.migrate_stored_history(spark, odd.folder, str(tmp_path))
    )
    assert_same_rows(
        stores.migrate_stored_history(spark, odd.folder, str(tmp_path)), first_run_rows
    )
    outputs = Outputs(spark, str(tmp_path))
    for stage in ("tables", "index"):
        assert_same_rows(
            outputs.read(stage).select("stream", "id"),
            [row[2:4] for row in first_run_rows],
        )
    assert (
        outputs.read("index")
        .filter("nvl(effectiveDate, terminationDate) IS NOT NULL")
        .isEmpty()
    )
    reason_counts = Counter(
        pq.read_table(tmp_path / "unmigrated")["reason"].to_pylist()
    )
    assert reason_counts["shifted_line"] == 5 and reason_counts["fix_bad_checksum"] == 1


def test_expiry_logs_removed_rows_and_retains_the_rest(spark, odd, tmp_path):
    stores.expire_stored_history(spark, odd.folder, str(tmp_path))
    retained = expected.LandedTables(tmp_path)
    removal_log = pq.read_table(tmp_path / "removed").to_pydict()
    assert not {"line_text", "file_text"} & removal_log.keys()
    for table, key in (("table_lines", "line_id"), ("archive_files", "file_path")):
        expected_by_key = {
            row[key]: row
            for row in odd.table(table)
            if row[key] not in removal_log[key]
        }
        assert len(expected_by_key) < len(odd.table(table))
        assert {row[key]: row for row in retained.table(table)} == expected_by_key

    shutil.copy(Path(odd.folder, "fetch_requests.parquet"), tmp_path)
    rerun_df = stores.expire_stored_history(spark, retained.folder)
    assert rerun_df.filter(
        "lines_removed + files_removed > 0 OR status = 'expired'"
    ).isEmpty()
