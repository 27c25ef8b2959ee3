"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import hashlib
import logging
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dealtape.options import IngestOptions, Pace, select_stages
from dealtape.plans import ingest, monitors
from dealtape.schemas import TABLE_SCHEMAS
from dealtape.sinks.base import FolderSink
from dealtape.sinks.keyed import KeyedTable
from dealtape.sources.envelopes import as_envelopes, decode_text_by_content
from dealtape.sources.streams import read_file_stream, read_queue
from dealtape.streaming.ingest import run_ingest
from dealtape.streaming.monitors import ingest_rates, reject_rate_alerts
from dealtape.streaming.orders import unanswered_orders
from dealtape.streaming.runner import await_queries
from dealtape.streaming.service import SERVICE_OPTIONS, Service
from dealtape.streaming.sessions import sender_sessions
from dealtape.streaming.trades import upsert_latest_trades
from tests.support import expected
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.made_up import START_TIME, make_queue_row, fix, write_rows
from tests.support.threads import side_by_side

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def run_incrementally(spark, dataset, tmp_path, job, table="queue_messages"):
    """Write a table as three input files, restarting the job on the same output after each.

    The second batch's checkpoint commit file is deleted to simulate a crash, so the third run must replay it.
    """
    input_dir = tmp_path / "landed"
    rows = [tuple(row.values()) for row in dataset.table(table)]
    input_dir.mkdir()
    for static_table in ("saved_searches", "feed_routes"):
        shutil.copy(Path(dataset.folder, f"{static_table}.parquet"), input_dir)
    for part in range(3):
        write_rows(
            input_dir / f"{table}.parquet" / f"{part}.parquet", table, rows[part::3]
        )
        result = job(spark, str(input_dir), str(tmp_path / "output"))
        if part == 1:
            [commits_dir] = tmp_path.glob("output/progress/*/commits")
            (commits_dir / "1").unlink()
            (commits_dir / ".1.crc").unlink(missing_ok=True)
    return result


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_queue_stream,
        ingest.ingest_topic_stream,
        ingest.ingest_text_tables_inline_raw,
        ingest.republish_queue,
        ingest.republish_topic,
        monitors.stream_reject_rate_alerts,
        monitors.stream_search_alerts,
        monitors.stream_upsert_latest_trades,
        monitors.stream_sender_sessions,
        monitors.stream_unanswered_orders,
        monitors.stream_open_orders,
    ],
)
@side_by_side
def test_result_is_independent_of_restarts_and_batch_boundaries(
    request, spark, odd, tmp_path_factory, job
):
    table = "topic_records" if "topic" in job.__name__ else "queue_messages"
    result = run_incrementally(
        spark, odd, tmp_path_factory.mktemp(job.__name__), job, table
    )
    assert_same_rows(result, getattr(expected, job.__name__)(odd))


def test_deduplicates_messages_across_restarts(spark, odd, tmp_path):
    result = run_incrementally(
        spark, odd, tmp_path, monitors.stream_drop_resends, "topic_records"
    )
    deliveries = {
        (
            m.stream,
            m.guid,
            hashlib.sha256(m.payload.encode()).hexdigest(),
            m.shard,
            m.delivery_id,
        )
        for m in odd.accepted_topic
    }
    emitted_rows = collect_rows(result)
    assert set(emitted_rows) <= deliveries
    assert sorted(row[:3] for row in emitted_rows) == sorted(
        {delivery[:3] for delivery in deliveries}
    )


@pytest.mark.parametrize(
    ("files", "stage", "batch"), [(1, "index", 0), (3, "rejects", 1)]
)
def test_recovery_drill_resumes_after_injected_failure(
    spark, odd, tmp_path, caplog, files, stage, batch
):
    rows = [tuple(row.values()) for row in odd.table("queue_messages")]
    for part in range(files):
        path = tmp_path / "queue_messages.parquet" / f"{part}.parquet"
        write_rows(path, "queue_messages", rows[part::files])
    result = ingest.resume_ingest_after_stop(
        spark, str(tmp_path), None, ONE_FILE_PER_BATCH, stage
    )
    assert (
        f"recovery drill: stopping batch {batch} after the {stage} stage"
        in caplog.messages
    )
    assert_same_rows(result, expected.resume_ingest_after_stop(odd))


def test_recovery_drill_raises_if_failure_is_never_injected(spark, odd):
    with pytest.raises(RuntimeError, match="never got to stop"):
        ingest.resume_ingest_after_stop(spark, odd.folder, stop_after="archive")


def test_each_stage_uses_configured_partition_count(spark, sample, tmp_path):
    stage_partitions = {"normalize": 2, "rejects": 3, "republish": 5}
    options = IngestOptions(
        name="sized", tables=False, index=False, partitions=stage_partitions
    )
    ingest.ingest_with_stage_switches(spark, sample.folder, str(tmp_path), (options,))
    for folder, file_count in (("rejects", 3), ("outboxes", 5)):
        assert len(list((tmp_path / "sized" / folder).rglob("part-*"))) == file_count


def test_service_keeps_state_across_restarts_and_runs_continuously(
    spark, odd, tmp_path
):
    input_dir = tmp_path / "landed"
    output_dir = str(tmp_path / "output")
    rows_by_id = {
        row["delivery_id"]: tuple(row.values()) for row in odd.table("queue_messages")
    }
    parts = [odd.queue[part::3] for part in range(3)]

    def write_input_file(part):
        part_rows = [rows_by_id[m.delivery_id] for m in parts[part]]
        write_rows(tmp_path / "arriving.parquet", "queue_messages", part_rows)
        input_dir.mkdir(exist_ok=True)
        (tmp_path / "arriving.parquet").rename(input_dir / f"{part}.parquet")

    write_input_file(0)
    initial_service = Service(spark, str(input_dir), output_dir).wait()
    assert_same_rows(
        initial_service.status(), expected.build_service_status(parts[0], parts[0])
    )

    write_input_file(1)
    continuous_options = replace(SERVICE_OPTIONS, pace=Pace(every_seconds=0.2))
    continuous_service = Service(spark, str(input_dir), output_dir, continuous_options)
    try:
        continuous_service.queries[0].processAllAvailable()
        write_input_file(2)
        for query in continuous_service.queries * 2:
            query.processAllAvailable()
    finally:
        continuous_service.stop()
    assert_same_rows(
        continuous_service.status(),
        expected.build_service_status(odd.queue, parts[1] + parts[2]),
    )
    idle_service = Service(spark, str(input_dir), output_dir).wait()
    assert_same_rows(
        idle_service.status(), expected.build_service_status(odd.queue, [])
    )


class StreamingJobHarness:
    """Write queue messages to an input directory and run a streaming job over it."""

    def __init__(self, spark, tmp_path, job):
        self.spark, self.job = spark, job
        self.folder = tmp_path / "landed"
        self.output = str(tmp_path / "output")

    def land(self, *rows):
        write_rows(self.folder / f"{rows[0][0]}.parquet", "queue_messages", rows)
        return self

    def start(self):
        messages_df = read_queue(self.spark, str(self.folder), ONE_FILE_PER_BATCH)
        return self.job(as_envelopes(messages_df), self.output)

    def result(self, *columns):
        return sorted(collect_rows(self.start().finish().select(*columns)))


def sent(delivery_id, msg_type, sending_time, *fields):
    return make_queue_row(
        delivery_id, "FIX", fix(msg_type, (52, f"20240301-{sending_time}"), *fields)
    )


@pytest.mark.parametrize(
    "job", [upsert_latest_trades, sender_sessions, unanswered_orders]
)
def test_small_batch_avoids_table_reads_and_writes_few_rows(
    spark, tmp_path, monkeypatch, job
):
    def generate_rows(indices):
        for n in indices:
            yield sent(2 * n, "D", "09:00:00", (11, f"r{n}"), (49, f"DESK{n}"))
            yield make_queue_row(2 * n + 1, "XML", "<a/>", guid=f"t{n}")

    harness = StreamingJobHarness(spark, tmp_path, job).land(
        *generate_rows(range(2000))
    )
    assert harness.start().finish().count() == 2000
    existing_files = set(Path(harness.output).rglob("part-*"))

    def fail_on_read(*_args):
        raise AssertionError("the batch read stored rows")

    with monkeypatch.context() as patcher:
        patcher.setattr(KeyedTable, "_latest", fail_on_read)
        patcher.setattr(FolderSink, "read", fail_on_read)
        job_run = harness.land(*generate_rows([2000])).start()
        await_queries(job_run.query)
    assert job_run.query.lastProgress.stateOperators[0].numRowsUpdated <= 2
    new_files = set(Path(harness.output).rglob("part-*")) - existing_files
    assert sum(pq.read_metadata(path).num_rows for path in new_files) <= 2
    assert job_run.read().count() == 2001


def test_late_message_merges_two_sessions(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, sender_sessions)
    sender_field = (49, "DESK")
    harness.land(
        sent(1, "D", "09:00:00", sender_field), sent(2, "R", "10:00:00", sender_field)
    )
    assert harness.result("messages") == [(1,), (1,)]
    harness.land(
        sent(3, "0", "09:30:00", sender_field),
        sent(4, "0", "10:30:00.000001", sender_field),
    )
    assert harness.result("messages", "orders", "quote_requests") == [
        (1, 0, 0),
        (3, 1, 1),
    ]


def test_execution_report_matches_order_regardless_of_arrival_order(spark, tmp_path):
    def make_order(delivery_id, request):
        return sent(delivery_id, "D", "09:00:07", (11, request), (49, "DESK"))

    def make_report(delivery_id, request, sending_time):
        return sent(delivery_id, "8", sending_time, (11, request), (56, "DESK"))

    harness = StreamingJobHarness(spark, tmp_path, unanswered_orders).land(
        make_report(1, "first", "09:00:02")
    )
    assert harness.result("request_id") == []
    harness.land(make_order(2, "first"), make_order(3, "late"), make_order(4, "slow"))
    assert harness.result("request_id") == [("late",), ("slow",)]
    harness.land(
        make_report(5, "late", "09:00:12"), make_report(6, "slow", "09:00:12.000001")
    )
    assert harness.result("request_id") == [("slow",)]


def test_alert_is_retracted_when_reject_rate_drops_below_threshold(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, reject_rate_alerts)
    harness.land(
        *(make_queue_row(n, "XML" if n >= 2 else None, "<a/>") for n in range(20))
    )
    assert harness.result("messages", "rejected") == [(20, 2)] * 4
    assert harness.land(make_queue_row(20, "XML", "<a/>")).result("messages") == []


def test_ingest_rates_include_late_rows_and_report_batch_metrics(
    spark, tmp_path, caplog
):
    harness = StreamingJobHarness(spark, tmp_path, ingest_rates)
    next_year = START_TIME.replace(year=2025)
    harness.land(
        make_queue_row(1, "XML", "abc"), make_queue_row(2, "XML", None, at=next_year)
    )
    harness.land(make_queue_row(3, None, "de"))
    job_run = harness.start()
    with caplog.at_level(logging.INFO, "dealtape"):
        rates_df = job_run.finish().select("minute_start", "messages", "stored_bytes")
    assert_same_rows(rates_df, [(START_TIME, 2, 5), (next_year, 1, 0)])
    totals = [
        progress.observedMetrics["batch_total"]
        for progress in job_run.query.recentProgress
    ]
    assert sorted(total.messages for total in totals) == [1, 2]
    assert len([line for line in caplog.messages if "took in" in line]) == 2


def test_restart_without_new_input_is_noop(spark, odd, tmp_path):
    def run():
        text_df = read_file_stream(
            spark, f"{odd.folder}/text_messages.parquet", TABLE_SCHEMAS["text_messages"]
        )
        options = select_stages("tables")
        return run_ingest(
            spark, text_df, str(tmp_path), options, decoder=decode_text_by_content
        )

    tables_df = run().read("tables")
    expected_rows = [(row[1], row[3]) for row in expected.custom_decoder(odd) if row[3]]
    assert_same_rows(tables_df.select("id", "stream"), expected_rows)
    existing_files = set(tmp_path.rglob("part-*"))
    run()
    assert set(tmp_path.rglob("part-*")) == existing_files
