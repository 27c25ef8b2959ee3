"""Test that a backlog increases the number of ingestion tasks rather than their size."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dealtape.options import Pace, select_stages
from dealtape.plans import ingest
from dealtape.session import session_settings
from dealtape.sinks.outputs import Outputs
from dealtape.sinks.tables import traced_records
from dealtape.sources.tables import table_path
from dealtape.streaming.ingest import build_envelope_stream, run_ingest
from tests.support import expected
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.made_up import make_queue_row, fix, write_rows

MIB = 1 << 20
FILES, MESSAGES_PER_FILE = 8, 48
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
DISABLE_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def max_partition_bytes(df, column):
    sizes_df = df.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length(column)))
    return max(size for _, size in collect_rows(sizes_df))


@pytest.fixture(scope="module")
def backlog(odd, tmp_path_factory):
    """Create a backlog of landed files, 3 MiB each."""
    input_dir = tmp_path_factory.mktemp("backlog")
    rng = random.Random(1)
    shutil.copy(Path(odd.folder, "feed_routes.parquet"), input_dir)
    # Use synthetic payloads of random hex digits so that Parquet can't compress them.
    rows = [
        make_queue_row(delivery_id, "XML", f"<a>{rng.randbytes(32 << 10).hex()}</a>")
        for delivery_id in range(FILES * MESSAGES_PER_FILE)
    ]
    for file_index in range(FILES):
        path = input_dir / "queue_messages.parquet" / f"{file_index}.parquet"
        write_rows(path, "queue_messages", rows[file_index::FILES])
    return expected.LandedTables(input_dir)


@pytest.fixture
def task_bytes(spark, monkeypatch):
    """Record the payload bytes per partition sent to the sinks, using single-core input splits."""
    partition_sizes = []
    original_deliver = Outputs.deliver

    def deliver_spy(outputs, records_df, *args):
        sizes_df = records_df.groupBy(F.spark_partition_id()).sum("stored_bytes")
        partition_sizes.extend(size for _, size in collect_rows(sizes_df))
        original_deliver(outputs, records_df, *args)

    monkeypatch.setattr(Outputs, "deliver", deliver_spy)
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield partition_sizes


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_queue_stream,
        ingest.ingest_text_tables_inline_raw,
        ingest.ingest_with_stage_switches,
        ingest.republish_queue,
    ],
)
def test_backlog_is_fully_ingested_with_bounded_task_size(
    spark, backlog, task_bytes, job
):
    assert_same_rows(
        job(spark, backlog.folder), getattr(expected, job.__name__)(backlog)
    )
    assert max(task_bytes) <= 16 * MIB


def test_task_size_is_bounded_with_files_per_batch_limit(spark, backlog, task_bytes):
    ingest.ingest_queue_stream(spark, backlog.folder, pace=Pace(files_per_batch=FILES))
    assert max(task_bytes) <= 16 * MIB


def test_respects_lower_session_max_partition_bytes(spark, backlog, task_bytes):
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: "4m"}):
        ingest.ingest_queue_stream(spark, backlog.folder)
    assert max(task_bytes) <= 4 * MIB


def test_path_selection_does_not_shuffle_feed_into_one_partition(
    spark, backlog, task_bytes
):
    with session_settings(spark, DISABLE_AUTO_BROADCAST):
        counts_df = ingest.ingest_with_stage_switches(spark, backlog.folder)
    assert_same_rows(counts_df, expected.ingest_with_stage_switches(backlog))
    assert max(task_bytes) <= 16 * MIB


def test_republish_does_not_shuffle_feed_into_one_partition(spark, backlog):
    with session_settings(spark, DISABLE_AUTO_BROADCAST):
        republished_df = ingest.republish_queue(spark, backlog.folder)
    assert_same_rows(republished_df, expected.republish_queue(backlog))
    # Each task writes one file per outbox, so file size reflects task size.
    file_sizes_df = republished_df.groupBy(F.input_file_name()).agg(
        F.sum(F.octet_length("body"))
    )
    assert max(size for _, size in collect_rows(file_sizes_df)) <= 16 * MIB


def test_text_table_reads_have_bounded_partition_size(spark, backlog, monkeypatch):
    max_sizes = []

    def traced_records_spy(trace_df, text_tables):
        max_sizes.append(max_partition_bytes(text_tables["XML_TXT"], "value"))
        return traced_records(trace_df, text_tables)

    monkeypatch.setattr(ingest, "traced_records", traced_records_spy)
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert (
            ingest.ingest_text_tables_inline_raw(spark, backlog.folder).sparkSession
            is spark
        )
    assert max(max_sizes) <= 16 * MIB


def test_trace_join_has_bounded_partition_size_with_few_shuffle_partitions(
    spark, backlog
):
    settings = {"spark.sql.shuffle.partitions": "1", ADVISORY_PARTITION_SIZE_KEY: "1m"}
    with session_settings(spark, {**DISABLE_AUTO_BROADCAST, **settings}):
        lines_df = ingest.ingest_text_tables_inline_raw(spark, backlog.folder)
        assert max_partition_bytes(lines_df, "line") <= 2 * MIB


def test_text_table_reads_preserve_heavily_duplicated_lines(spark, tmp_path):
    # Synthetic messages. A newline in the filename produces a record that spans two lines.
    skewed_rows = [
        *(
            make_queue_row(n, "FIX", fix("D", (58, "x" * 999)), guid="f")
            for n in range(40)
        ),
        *(
            make_queue_row(n, "XML", "<a/>" * 999, guid="x", filename=f"{n}\nb")
            for n in range(40, 80)
        ),
    ]
    duplicate_pairs = [
        make_queue_row(n, "XML", "<b/>", guid=f"x{n // 2}") for n in range(80, 90)
    ]
    write_rows(
        tmp_path / "queue_messages.parquet",
        "queue_messages",
        skewed_rows + duplicate_pairs,
    )
    expected_rows = list(
        expected.ingest_text_tables_inline_raw(expected.LandedTables(tmp_path))
    )
    assert len(expected_rows) == 90
    with session_settings(spark, {ADVISORY_PARTITION_SIZE_KEY: "64k"}):
        assert_same_rows(
            ingest.ingest_text_tables_inline_raw(spark, str(tmp_path)), expected_rows
        )


def test_building_stream_does_not_modify_caller_session(spark, odd, tmp_path):
    initial_state = spark.conf.getAll, spark.catalog.listTables("global_temp")
    source_path = table_path(odd.folder, "queue_messages")
    assert (
        build_envelope_stream(Outputs(spark, str(tmp_path)), source_path).sparkSession
        is spark
    )
    assert (spark.conf.getAll, spark.catalog.listTables("global_temp")) == initial_state


def test_decoder_can_access_source_file_metadata(spark, backlog, tmp_path):
    def with_source_filename(messages_df):
        return messages_df.withColumn("filename", F.col("_metadata.file_name"))

    source_path = table_path(backlog.folder, "queue_messages")
    options = select_stages("tables")
    outputs = run_ingest(
        spark, source_path, str(tmp_path), options, decoder=with_source_filename
    )
    expected_rows = [
        (m.delivery_id, f"{m.delivery_id % FILES}.parquet") for m in backlog.accepted
    ]
    assert_same_rows(
        outputs.read("tables").select("delivery_id", "source_id"), expected_rows
    )
