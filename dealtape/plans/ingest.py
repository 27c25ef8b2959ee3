"""Jobs that ingest messages and write them to tables, the archive, search indexes and outboxes."""

import logging
from dataclasses import replace
from datetime import date
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealtape import loads
from dealtape.functions.fix import INDEXED_COLUMNS
from dealtape.operators.frames import union_all
from dealtape.operators.normalize import accepted
from dealtape.options import (
    QUEUE,
    SINK_STAGES,
    TOPIC,
    IngestOptions,
    Pace,
    select_stages,
)
from dealtape.schemas import DELIVERY_KEY
from dealtape.sinks import archive
from dealtape.sinks.bulk import BulkSink, Sender, unpack_requests
from dealtape.sinks.outbox import Encoder, encode_for_reading
from dealtape.sinks.outputs import Outputs
from dealtape.sinks.tables import traced_records
from dealtape.sources.envelopes import MESSAGE_KINDS, decode_json_envelope, union_feeds
from dealtape.sources.tables import (
    feed_routes,
    read_queue_envelopes,
    read_table,
    table_path,
    read_topic_envelopes,
)
from dealtape.storage import new_temp_path
from dealtape.streaming.ingest import create_receipts_sink, start_ingest
from dealtape.streaming.relay import RelayServices, start_relay
from dealtape.streaming.runner import await_queries
from dealtape.streaming.service import SERVICE_OPTIONS, Service

log = logging.getLogger(__name__)

LAUNCHES = (
    IngestOptions(name="defaults"),
    IngestOptions(
        name="store_only", paths=9, archive=True, index=False, republish=False
    ),
    IngestOptions(name="drain", paths=3, normalize=False),
)


def _start_ingest_query(
    spark: SparkSession, data_dir: str, root: str, options: IngestOptions
) -> tuple[StreamingQuery, Outputs]:
    outputs = Outputs(spark, root, options, feed_routes(spark, data_dir))
    return (
        start_ingest(outputs, table_path(data_dir, options.message_kind.table)),
        outputs,
    )


def _run_ingest(
    spark: SparkSession, data_dir: str, output: str | None, options: IngestOptions
) -> Outputs:
    query, outputs = _start_ingest_query(
        spark, data_dir, output or new_temp_path(spark, options.name), options
    )
    await_queries(query)
    return outputs


def _build_outputs(
    spark: SparkSession, output: str | None, *stages: str, **wiring
) -> Outputs:
    return Outputs(
        spark, output or new_temp_path(spark, "load"), select_stages(*stages), **wiring
    )


def ingest_queue_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Stream all queue feeds into tables, search indexes and outboxes; return both tables."""
    outputs = _run_ingest(
        spark, data_dir, output, IngestOptions(name="queues", paths=None, pace=pace)
    )
    trade_columns = ("source_id", "content_type", "trade_id")
    return outputs.read("tables").select(
        "delivery_id", "feed", "stream", "id", *INDEXED_COLUMNS, *trade_columns
    )


def ingest_topic_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Stream the topic into tables, search indexes and the output topic; return full records."""
    options = IngestOptions(
        name="topic", transport=TOPIC, keep_payloads=True, pace=pace
    )
    tables_df = _run_ingest(spark, data_dir, output, options).read("tables")
    return tables_df.selectExpr(
        "shard",
        "delivery_id AS seq",
        "stream",
        "id",
        *INDEXED_COLUMNS,
        "trade_id",
        "source_id",
        "content_type",
        "xml_message",
        "payload AS raw_message",
    )


def ingest_text_tables_inline_raw(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Stream the queues into rolling text tables with the payload inlined; read the lines back."""
    text_options = {"table_format": "text", "inline_raw": True, "trace_lines": True}
    options = select_stages("tables", name="text_tables", pace=pace, **text_options)
    outputs = _run_ingest(spark, data_dir, output, options)
    lines_by_stream = {
        stream: table.read_in_splits(spark, pace.bytes_per_task)
        for stream, table in outputs.tables.items()
    }
    return traced_records(outputs.line_trace.read(spark), lines_by_stream)


def ingest_mixed_envelopes(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Stream map, text and JSON messages into shared sinks and the topic; return their lineage."""
    root = output or new_temp_path(spark, "mixed")
    kinds = ("map", "text", "json")
    job_options = (
        select_stages(
            *SINK_STAGES, name=kind, decoder=kind, republish_to=TOPIC, pace=pace
        )
        for kind in kinds
    )
    queries, (outputs, *_) = zip(
        *(
            _start_ingest_query(spark, data_dir, root, options)
            for options in job_options
        )
    )
    await_queries(*queries)

    columns_by_stage = {
        "rejects": ["guid AS id", "reason"],
        "tables": ["id", "stream"],
        "archive": ["content"],
        "index": ["document"],
        "republish": ["topic", "body"],
    }
    stage_dfs = (
        outputs.read(stage).selectExpr(*DELIVERY_KEY, *cols)
        for stage, cols in columns_by_stage.items()
    )
    source_labels = (
        F.when(F.col("shard") == MESSAGE_KINDS[kind].shard, kind) for kind in kinds
    )
    return (
        union_all(*stage_dfs)
        .groupBy(
            F.coalesce(*source_labels).alias("source"),
            F.expr("delivery_id AS source_no"),
            "feed",
        )
        .agg(
            *(F.max(name).alias(name) for name in ("id", "reason", "stream")),
            F.count("stream").alias("table_rows"),
            *(
                F.max(name).alias(name)
                for name in ("content", "document", "topic", "body")
            ),
        )
    )


def run_standing_service(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Run ingestion, archiving and feed monitors on new data; return totals per feed."""
    source_path = table_path(data_dir, "queue_messages")
    root = output or new_temp_path(spark, "service")
    return (
        Service(spark, source_path, root, replace(SERVICE_OPTIONS, pace=pace))
        .wait()
        .status()
    )


def ingest_with_stage_switches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    launches: tuple[IngestOptions, ...] = LAUNCHES,
) -> DataFrame:
    """Run ingestion with several configurations and return record counts per run and stage."""
    root = output or new_temp_path(spark, "launches")
    runs = [
        _start_ingest_query(spark, data_dir, f"{root}/{options.name}", options)
        for options in launches
    ]
    await_queries(*(query for query, _ in runs))

    all_stages_df = spark.sql(
        f"SELECT explode(array{('source', *SINK_STAGES)}) AS stage"
    )
    run_dfs = []
    for _, outputs in runs:
        source_df = (
            create_receipts_sink(outputs)
            .read(spark)
            .selectExpr("'source' AS stage", "received AS records")
        )
        sink_dfs = (
            outputs.read(s).selectExpr(f"'{s}' AS stage", "1 AS records")
            for s in SINK_STAGES
        )
        run_name = F.lit(outputs.options.name)
        run_dfs.append(
            union_all(all_stages_df, source_df, *sink_dfs).withColumn(
                "launch", run_name
            )
        )
    record_count = F.expr("coalesce(sum(records), 0) AS records")
    return union_all(*run_dfs).groupBy("launch", "stage").agg(record_count)


def resume_ingest_after_stop(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = Pace(),
    stop_after: str = "tables",
) -> DataFrame:
    """Test recovery by interrupting ingestion between two sinks and restarting; return sink contents.

    The failure is injected in the batch that reaches half of the input. With several batches, the
    restart therefore covers committed batches to skip, a partial batch to complete, and unread
    input. Raises RuntimeError if the input is non-empty and the failure was never injected.
    """
    source_path = table_path(data_dir, "queue_messages")
    options = IngestOptions(name="drill", paths=None, pace=pace)
    routes = feed_routes(spark, data_dir)
    outputs = Outputs(spark, output or new_temp_path(spark, "drill"), options, routes)
    message_count = read_table(spark, data_dir, "queue_messages").count()
    failure_injected = Event()

    def inject_failure(batch_id: int, stage: str) -> None:
        if stage != stop_after:
            return
        (received_count,) = (
            create_receipts_sink(outputs).read(spark).agg(F.sum("received")).first()
        )
        if received_count and 2 * received_count >= message_count:
            log.warning(
                "recovery drill: stopping batch %d after the %s stage", batch_id, stage
            )
            failure_injected.set()
            raise InterruptedError("stopped by the recovery drill")

    try:
        await_queries(start_ingest(outputs, source_path, after_stage=inject_failure))
    except StreamingQueryException:
        if not failure_injected.is_set():
            raise
    if message_count and not failure_injected.is_set():
        raise RuntimeError(
            f"the drill never got to stop after a stage named {stop_after!r}"
        )
    await_queries(start_ingest(outputs, source_path))

    stage_dfs = (
        outputs.read(stage)
        .withColumnRenamed("guid", "id")
        .withColumn("sink", F.lit(stage))
        for stage in options.stages
    )
    return union_all(*stage_dfs).select("sink", "delivery_id", "id", "reason")


def relay_live_brokers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    services: RelayServices = RelayServices(),
    pace: Pace = Pace(),
    restarts: int = 3,
) -> DataFrame:
    """Relay both transports to brokers and a search service; return counts per acknowledged batch.

    Only the configured `services` are contacted. By default there are none: the landed tables are
    read, and bulk requests and outbound messages are spooled to directories. If a service rejects
    a batch, the relay restarts and redelivers it, up to `restarts` times in total.
    """
    root = output or new_temp_path(spark, "relay")
    routes = feed_routes(spark, data_dir)

    def start_relay_query(transport: str) -> tuple[StreamingQuery, Outputs]:
        options = IngestOptions(
            name=transport, transport=transport, paths=None, pace=pace
        )
        source_path = table_path(data_dir, options.message_kind.table)
        return start_relay(spark, source_path, root, options, services, routes)

    for restarts_left in reversed(range(restarts + 1)):
        (queue_query, outputs), (topic_query, topic_outputs) = start_relay_query(
            QUEUE
        ), start_relay_query(TOPIC)
        try:
            await_queries(queue_query, topic_query)
            break
        except StreamingQueryException as error:
            if not restarts_left:
                raise
            log.warning("restarting the relay after: %s", error)

    spooled_df = union_all(outputs.read("republish"), topic_outputs.read("republish"))
    requests_df = BulkSink(root, outputs.options.bulk_size).read(spark)
    metric_dfs = (
        create_receipts_sink(outputs).read(spark).select("load", "received"),
        outputs.read("rejects").selectExpr("load", "1 AS rejected"),
        requests_df.selectExpr("load", "documents", "1 AS bulk_requests"),
        spooled_df.selectExpr("load", "1 AS spooled_messages"),
    )
    metric_names = (
        "received",
        "rejected",
        "documents",
        "bulk_requests",
        "spooled_messages",
    )
    totals = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_names)
    return union_all(*metric_dfs).groupBy(F.col("load").alias("batch")).agg(*totals)


def backfill_all_feeds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    reload_day: date = date(2024, 3, 1),
) -> DataFrame:
    """Backfill all queue and topic history, reload one day, and return row counts per output."""
    routes = feed_routes(spark, data_dir)
    outputs = _build_outputs(spark, output, *SINK_STAGES, routes=routes)
    history_df = union_feeds(
        read_queue_envelopes(spark, data_dir), read_topic_envelopes(spark, data_dir)
    )
    loads.backfill(history_df, outputs)
    loads.backfill(history_df, outputs, days=[reload_day])

    count_aliases = {
        "tables": "table_rows",
        "archive": "archive_rows",
        "index": "documents",
        "republish": "outbound",
    }
    stage_dfs = (
        outputs.read(stage).selectExpr(
            "feed",
            "date(ingest_ts) AS day",
            "stream",
            "id" if stage == "tables" else "string(NULL) AS id",
            f"'{stage}' AS stage",
        )
        for stage in count_aliases
    )
    return (
        union_all(*stage_dfs)
        .groupBy("feed", "day", "stream")
        .agg(
            *(
                F.expr(f"count_if(stage = '{stage}') AS {name}")
                for stage, name in count_aliases.items()
            ),
            F.count_distinct("id").alias("distinct_ids"),
        )
    )


def archive_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive accepted queue messages, prefixing STV payloads with their XML; read them back."""
    outputs = _build_outputs(spark, output, "archive")
    loads.load_batch(read_queue_envelopes(spark, data_dir), outputs)
    return outputs.read("archive").select(
        "delivery_id", "feed", "ingest_ts", "stream", "id", "content"
    )


def archive_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign versioned names to messages that share an id, so later ones never overwrite the first."""
    return archive.archive_versions(accepted(read_queue_envelopes(spark, data_dir)))


def republish_queue(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Stream every queue message as XML to its feed's outbox; read the outboxes back."""
    options = select_stages("republish", name="republish", pace=pace)
    outputs = _run_ingest(spark, data_dir, output, options)
    return outputs.read("republish").select(
        "delivery_id", "feed", "destination", "body"
    )


def republish_topic(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Stream every topic record as unkeyed XML to the output topic's directory; read it back."""
    options = select_stages("republish", name="republish", transport=TOPIC, pace=pace)
    published_df = _run_ingest(spark, data_dir, output, options).read("republish")
    return published_df.selectExpr(
        "shard", "delivery_id AS seq", "topic", "message_key", "body"
    )


def custom_encoder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoder: Encoder = encode_for_reading,
) -> DataFrame:
    """Republish queue messages with a custom encoder, writing one outbox per destination."""
    routes = feed_routes(spark, data_dir)
    outputs = _build_outputs(spark, output, "republish", routes=routes, encoder=encoder)
    loads.load_batch(read_queue_envelopes(spark, data_dir), outputs)
    return outputs.read("republish").select("delivery_id", "destination", "body")


def index_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each accepted queue message's JSON document to its index store; read them back."""
    outputs = _build_outputs(spark, output, "index")
    loads.load_batch(read_queue_envelopes(spark, data_dir), outputs)
    return outputs.read("index").select(
        "delivery_id", "index_name", "doc_type", "document"
    )


def bulk_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    send: Sender | None = None,
) -> DataFrame:
    """Batch the search documents into bulk requests and return each document's request assignment.

    If `send` is provided, it is used to submit the requests.
    """
    root = output or new_temp_path(spark, "bulk")
    bulk_sink = BulkSink(root, IngestOptions.bulk_size, send)
    outputs = _build_outputs(spark, root, "index", replaced={"index": [bulk_sink]})
    loads.load_batch(read_queue_envelopes(spark, data_dir), outputs)
    return unpack_requests(bulk_sink.read(spark))


def ingest_landed_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load JSON Lines queue exports into the tables and return the outcome of each line."""
    envelopes = decode_json_envelope(read_table(spark, data_dir, "landed_lines"))
    records = loads.load_batch(
        envelopes, _build_outputs(spark, output, "tables"), keep_records=True
    )
    passthrough_columns = ("guid", "filename", "effective_date", "termination_date")
    return records.select(
        "line_id", "feed", *passthrough_columns, "stream", "payload", "reason"
    )


def quarantine_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine queue and topic messages that fail normalization, with the reason and raw bytes."""
    outputs = _build_outputs(spark, output)
    envelopes = union_feeds(
        read_queue_envelopes(spark, data_dir), read_topic_envelopes(spark, data_dir)
    )
    loads.load_batch(envelopes, outputs)
    return outputs.read("rejects").selectExpr(
        "feed",
        "shard",
        "delivery_id AS seq",
        "ingest_ts",
        "guid",
        "payload_type",
        "reason",
        "original",
    )


def replay_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the queues, replay the rejects with relaxed validation, and flag those recovered."""
    outputs = _build_outputs(spark, output, "tables")
    loads.load_batch(read_queue_envelopes(spark, data_dir), outputs)
    return loads.replay_quarantine(outputs).selectExpr(
        "delivery_id",
        "id",
        "first_reason",
        "reason AS final_reason",
        "reason IS NULL AS recovered",
        "stream",
    )
