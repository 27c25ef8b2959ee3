"""Tests for the sinks that write to external services, using fake clients."""

import io
import json
import urllib.request
import uuid
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from dealtape.operators.normalize import normalize
from dealtape.options import IngestOptions, Pace
from dealtape.plans.ingest import bulk_index, relay_live_brokers
from dealtape.sinks.brokers import KafkaSink
from dealtape.sinks.bulk import BulkSink, DeliveryError, http_sender
from dealtape.sources.streams import (
    kafka_rows_to_topic_records,
    build_kafka_source_options,
)
from dealtape.streaming.relay import RelayServices, start_relay
from dealtape.streaming.runner import await_queries
from tests.support.compare import assert_same_rows
from tests.support.made_up import (
    START_TIME,
    make_queue_row,
    make_envelopes_df,
    write_rows,
)


def test_failed_batch_is_reported_and_redelivered(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    output_dir = str(tmp_path / "output")
    indexed_dir = tmp_path / "indexed"
    published_dir = tmp_path / "published"
    published_dir.mkdir()
    rows = [make_queue_row(n, "XML", f"<n{n}/>") for n in range(12)]
    write_rows(landing_dir / "0.parquet", "queue_messages", rows)

    def send_bulk(body):
        for action in body.splitlines()[::2]:
            (indexed_dir / json.loads(action)["index"]["_id"]).touch()

    def publish(messages):
        for message in messages:
            (published_dir / uuid.uuid4().hex).write_text(message.body)

    options = IngestOptions(bulk_size=5)
    services = RelayServices(publish=publish, send_bulk=send_bulk)

    def run_relay():
        await_queries(
            start_relay(spark, str(landing_dir), output_dir, options, services)[0]
        )

    def read_bulk_outcomes():
        return (
            BulkSink(output_dir, 5)
            .outcomes.read(spark)
            .selectExpr("documents", "error IS NULL")
        )

    with pytest.raises(StreamingQueryException, match="3 bulk requests failed"):
        run_relay()
    assert_same_rows(read_bulk_outcomes(), [(5, False), (5, False), (2, False)])

    indexed_dir.mkdir()
    run_relay()
    assert_same_rows(read_bulk_outcomes(), [(5, True), (5, True), (2, True)])
    assert {path.name for path in indexed_dir.iterdir()} == {
        f"feed1::{n}" for n in range(12)
    }
    assert {path.read_text() for path in published_dir.iterdir()} == {
        f"<n{n}/>" for n in range(12)
    }


def test_incremental_indexing_sends_each_document_once_after_failed_run(
    spark, tmp_path
):
    indexed_dir = tmp_path / "indexed"

    def write_input_part(part):
        rows = [make_queue_row(n, "XML", "<a/>") for n in range(4 * part, 4 * part + 4)]
        write_rows(
            tmp_path / "queue_messages.parquet" / f"{part}.parquet",
            "queue_messages",
            rows,
        )

    def send_bulk(body):
        for action in body.splitlines()[::2]:
            (indexed_dir / uuid.uuid4().hex).write_text(
                json.loads(action)["index"]["_id"]
            )

    def run_bulk_index():
        return bulk_index(spark, str(tmp_path), str(tmp_path / "output"), send_bulk)

    write_input_part(0)
    with pytest.raises(DeliveryError):
        run_bulk_index()
    indexed_dir.mkdir()
    for part in (1, 2):
        write_input_part(part)
        run_bulk_index()
    assert_same_rows(run_bulk_index().select("delivery_id"), [(n,) for n in range(12)])
    sent_ids = sorted(path.read_text() for path in indexed_dir.iterdir())
    assert sent_ids == sorted(f"feed1::{n}" for n in range(12))


def test_relays_queue_and_topic_within_batch_limits_and_retries_failed_publish(
    spark, tmp_path, caplog
):
    published_dir = tmp_path / "published"
    failure_marker = tmp_path / "refused"
    published_dir.mkdir()
    for part in range(3):
        message_ids = range(4 * part, 4 * part + 4)
        rows_by_table = {
            "queue_messages": [
                make_queue_row(n, "XML", f"<q{n}/>") for n in message_ids
            ],
            "topic_records": [
                (n, 0, START_TIME, b"g::::::f::::::XML::::::<t%d/>" % n)
                for n in message_ids
            ],
        }
        for table, rows in rows_by_table.items():
            write_rows(tmp_path / f"{table}.parquet" / f"{part}.parquet", table, rows)
    write_rows(
        tmp_path / "feed_routes.parquet", "feed_routes", [("feed1", 1, "in", "out")]
    )

    def publish(messages):
        for destination, body in messages:
            if body == "<t5/>" and not failure_marker.exists():
                failure_marker.touch()
                raise OSError("the broker is away")
            (published_dir / uuid.uuid4().hex).write_text(f"{destination} {body}")

    services = RelayServices(publish=publish, send_bulk=len)
    batch_limits = Pace(files_per_batch=1)
    ledger_df = relay_live_brokers(
        spark, str(tmp_path), services=services, pace=batch_limits
    )
    assert len([line for line in caplog.messages if "the broker is away" in line]) == 1
    expected_batches = [
        (f"{name}-00000000{n}", 4, 4) for name in ("queue", "topic") for n in range(3)
    ]
    assert_same_rows(
        ledger_df.select("batch", "received", "documents"), expected_batches
    )
    expected_messages = {
        text for n in range(12) for text in (f"out <q{n}/>", f"deals.outbound <t{n}/>")
    }
    sent_messages = [path.read_text() for path in published_dir.iterdir()]
    assert (
        set(sent_messages) == expected_messages
        and sent_messages.count("deals.outbound <t4/>") == 2
    )


def test_relay_counts_reconcile_with_input(spark, odd):
    ledger_df = relay_live_brokers(spark, odd.folder).drop("bulk_requests")
    messages_by_transport = {
        "queue": (odd.queue, odd.accepted),
        "topic": (odd.topic, odd.accepted_topic),
    }
    expected_rows = [
        (
            f"{name}-000000000",
            len(received),
            len(received) - len(accepted),
            len(accepted),
            len(accepted),
        )
        for name, (received, accepted) in messages_by_transport.items()
    ]
    assert_same_rows(ledger_df, expected_rows)


def test_http_sender_raises_on_rejected_documents(monkeypatch):
    sent_requests = []
    items = [{"index": {"status": 201}}]

    def fake_urlopen(request, timeout):
        sent_requests.append((request.full_url, request.data))
        return io.BytesIO(json.dumps({"items": items}).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    send = http_sender("http://search.invalid/")
    send("{}\n{}\n")
    assert sent_requests == [("http://search.invalid/_bulk", b"{}\n{}\n")]
    items.append({"index": {"status": 400, "error": "unmapped"}})
    with pytest.raises(OSError, match="1 of 2 documents refused: unmapped"):
        send("{}\n{}\n")


def test_kafka_source_and_sink_rows_and_options(spark):
    arrival_ts = datetime(2024, 3, 10, 2, 30, 0, 123456)
    kafka_df = spark.createDataFrame(
        [(3, 41, arrival_ts.replace(tzinfo=UTC), b"x")],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    assert_same_rows(kafka_rows_to_topic_records(kafka_df), [(41, 3, arrival_ts, b"x")])
    kafka_config = {"linger.ms": "20", "acks": "1"}
    source_options = build_kafka_source_options(
        "broker.invalid", "in", Pace(records_per_batch=9), kafka_config
    )
    assert (
        source_options["maxOffsetsPerTrigger"],
        source_options["kafka.linger.ms"],
    ) == ("9", "20")

    sink = KafkaSink("broker.invalid", IngestOptions(), kafka_config)
    assert {
        "kafka.linger.ms": "20",
        "kafka.acks": "1",
    }.items() <= sink.writer_options().items()
    records_df = normalize(
        make_envelopes_df(
            spark, [make_queue_row(1, "XML", "<a/>"), make_queue_row(2, None, "x")]
        )
    )
    assert sink.rows(records_df).columns == ["topic", "key", "value"]
    assert_same_rows(sink.rows(records_df), [("deals.outbound", None, "<a/>")])
