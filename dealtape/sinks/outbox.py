"""Republish records as text messages, to each feed's output queue or to a single topic."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.functions.fix import SOH
from dealtape.operators.fix_tables import EXECUTION_REPORT, SESSION_TYPES
from dealtape.operators.frames import with_columns_evaluated_once
from dealtape.operators.normalize import outbound_payload
from dealtape.options import IngestOptions
from dealtape.schemas import PROVENANCE_SCHEMA, TRADE_STREAM
from dealtape.sinks.base import FolderSink, string_schema

# Adds a string `body` (null to skip the record) and an optional `destination` to accepted records.
Encoder = Callable[[DataFrame], DataFrame]


def encode_as_xml(records: DataFrame) -> DataFrame:
    """Encode every record as XML. This is the default encoder."""
    return records.withColumn("body", outbound_payload())


def encode_for_reading(records: DataFrame) -> DataFrame:
    """Encode payloads in their original format, skipping FIX session-level messages.

    FIX fields are separated by `|`, and execution reports are routed to a dedicated queue.
    """
    readable_fix = F.replace("payload", F.lit(SOH), F.lit("|"))
    body = F.when(F.col("stream") == TRADE_STREAM, F.col("payload")).when(
        ~F.col("tag35").isin(*SESSION_TYPES), readable_fix
    )
    destination = F.when(F.col("tag35") == EXECUTION_REPORT, "executions")
    return records.withColumns({"body": body, "destination": destination})


def _encode(records: DataFrame, encoder: Encoder) -> DataFrame:
    encoded_df = encoder(records.filter(F.isnull("reason")))
    column_types = dict(encoded_df.dtypes)
    if column_types.get("body") != "string":
        raise ValueError("the encoder's output lacks the column: body string")
    if "destination" not in column_types:
        encoded_df = encoded_df.withColumn("destination", F.lit(None).cast("string"))
    return with_columns_evaluated_once(encoded_df, {"body": F.col("body")}).filter(
        F.isnotnull("body")
    )


def republish_queue(
    records: DataFrame, routes: DataFrame | None, encoder: Encoder = encode_as_xml
) -> DataFrame:
    """Build outbound queue messages. A null `destination` defaults to the feed's output queue."""
    messages = _encode(records, encoder)
    if routes is None:
        return messages
    # Broadcast the routes (one row per feed); a shuffle join would send each feed to a single task.
    routed_df = messages.join(
        F.broadcast(routes.select("feed", "output_queue")), "feed", "left"
    )
    return routed_df.withColumn(
        "destination", F.coalesce("destination", "output_queue")
    )


def republish_topic(
    records: DataFrame, topic: str, encoder: Encoder = encode_as_xml
) -> DataFrame:
    """Build outbound topic records with null keys. Records with no destination go to `topic`."""
    return _encode(records, encoder).withColumns(
        {
            "topic": F.coalesce("destination", F.lit(topic)),
            "message_key": F.lit(None).cast("string"),
        }
    )


def _sanitize_folder_name(column_name: str) -> Column:
    """URL-encode a column into a portable folder name. The original value stays in the rows."""
    return F.url_encode(column_name)


def _compression_options(options: IngestOptions) -> dict[str, str]:
    return {"compression": "snappy" if options.compress else "none"}


def queue_outbox_sink(
    root: str,
    options: IngestOptions,
    routes: DataFrame | None,
    encoder: Encoder = encode_as_xml,
) -> FolderSink:
    """Return an outbox partitioned by feed, or by destination when a custom encoder may set one."""
    partition_column = "feed" if encoder is encode_as_xml else "destination"
    return FolderSink(
        f"{root}/outboxes",
        f"{PROVENANCE_SCHEMA}, {string_schema('stream', 'id', 'destination', 'body', 'outbox')}",
        lambda records: republish_queue(records, routes, encoder).withColumn(
            "outbox", _sanitize_folder_name(partition_column)
        ),
        split_by=("outbox",),
        options=_compression_options(options),
    )


def topic_outbox_sink(
    root: str, options: IngestOptions, encoder: Encoder = encode_as_xml
) -> FolderSink:
    """Return a folder sink that stands in for the output topic."""
    return FolderSink(
        f"{root}/topic",
        f"{PROVENANCE_SCHEMA}, {string_schema('stream', 'id', 'topic', 'message_key', 'body')}",
        lambda records: republish_topic(records, options.output_topic, encoder),
        options=_compression_options(options),
    )
