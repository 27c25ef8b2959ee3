"""The main ingestion job: stream messages in, normalize them once, and write to every sink."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealtape.options import TOPIC, IngestOptions
from dealtape.schemas import TABLE_SCHEMAS
from dealtape.sinks.base import FolderSink
from dealtape.sinks.outbox import Encoder, encode_as_xml
from dealtape.sinks.outputs import Outputs
from dealtape.sources.envelopes import Decoder, apply_custom_decoder
from dealtape.sources.streams import read_in_small_splits
from dealtape.storage import cached
from dealtape.streaming.runner import start_stream, await_queries

# Called with the batch ID and the name of the stage that was just written.
StageHook = Callable[[int, str], None]


def batch_load_id(job_name: str, batch_id: int) -> Column:
    """Return a batch's load ID. It includes the job name so different jobs can share outputs."""
    return F.lit(f"{job_name}-{batch_id:09d}")


def create_receipts_sink(outputs: Outputs) -> FolderSink:
    """Create the sink that records each batch's message and byte counts per feed."""

    def aggregate_by_feed(df: DataFrame) -> DataFrame:
        return df.groupBy("feed").agg(
            F.expr("count(*) AS received"),
            F.expr("coalesce(sum(stored_bytes), 0) AS stored_bytes"),
        )

    schema = "feed string, received bigint, stored_bytes bigint"
    return FolderSink(f"{outputs.root}/receipts", schema, aggregate_by_feed)


def build_envelope_stream(
    outputs: Outputs, source: str | DataFrame, decoder: Decoder | None = None
) -> DataFrame:
    """Decode `source` into envelopes for the selected feeds. `decoder` overrides the default."""
    options = outputs.options
    kind = outputs.options.message_kind
    if isinstance(source, str):
        # Each split is cached as one block several times its size, which every sink reads in full.
        source = read_in_small_splits(
            outputs.spark, source, TABLE_SCHEMAS[kind.table], options.pace
        )
    envelopes = apply_custom_decoder(source, decoder or kind.decoder).drop("_metadata")
    if kind.shard is not None:
        envelopes = envelopes.withColumn("shard", F.lit(kind.shard))
    if (
        options.transport == TOPIC
        or outputs.routes is None
        or options.last_path is None
    ):
        return envelopes
    selected_routes = outputs.routes.filter(F.col("path_no") <= options.last_path)
    # Broadcast the routes (one row per feed); a shuffle join would send each feed to a single task.
    return envelopes.join(
        F.broadcast(selected_routes.select("feed")), "feed", "left_semi"
    )


def start_ingest(
    outputs: Outputs,
    source: str | DataFrame,
    decoder: Decoder | None = None,
    after_stage: StageHook | None = None,
) -> StreamingQuery:
    """Start ingesting `source`, a path of landed messages or a streaming DataFrame, into `outputs`.

    Each batch is written to its sinks concurrently, or stage by stage if an `after_stage` hook is
    given. Writes are not atomic across sinks, so a reader may see one ahead of another. Wherever
    the job stops, a restart completes the batch without duplicating records in any folder.
    """
    options = outputs.options
    receipts_sink = create_receipts_sink(outputs)
    envelopes = build_envelope_stream(outputs, source, decoder)

    def write_receipts_only(batch: DataFrame, batch_id: int) -> None:
        receipts_sink.write(batch, batch_load_id(options.name, batch_id))

    def write_all_sinks(batch: DataFrame, batch_id: int) -> None:
        load_id = batch_load_id(options.name, batch_id)
        with cached(batch) as records:
            receipts_sink.write(records, load_id)
            if after_stage is None:
                outputs.deliver(records, load_id)
                return
            for stage in options.stages:
                outputs.deliver(records, load_id, [stage])
                after_stage(batch_id, stage)

    if options.normalize:
        stream_df = outputs.records(envelopes)
        batch_handler = write_all_sinks
    else:
        stream_df = envelopes.selectExpr("feed", "length(raw_message) AS stored_bytes")
        batch_handler = write_receipts_only
    return start_stream(
        stream_df, batch_handler, outputs.root, options.name, options.pace
    )


def run_ingest(
    spark: SparkSession,
    source: str | DataFrame,
    root: str,
    options: IngestOptions = IngestOptions(),
    routes: DataFrame | None = None,
    decoder: Decoder | None = None,
    encoder: Encoder = encode_as_xml,
) -> Outputs:
    """Ingest `source` into folders under `root`, resuming from the checkpoint if one exists."""
    outputs = Outputs(spark, root, options, routes, encoder)
    await_queries(start_ingest(outputs, source, decoder))
    return outputs
