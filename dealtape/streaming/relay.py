"""Ingestion with live services: consume from brokers, write to brokers and a search service."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dealtape.options import TOPIC, IngestOptions
from dealtape.sinks.base import Sink
from dealtape.sinks.brokers import KafkaSink, Publisher, PublisherSink
from dealtape.sinks.bulk import BulkSink, Sender
from dealtape.sinks.outputs import Outputs
from dealtape.sources.streams import build_kafka_source_options, read_kafka_topic
from dealtape.streaming.ingest import start_ingest


@dataclass(frozen=True)
class RelayServices:
    """External services used by the relay. Any that is omitted falls back to a folder.

    kafka_servers   bootstrap servers for the input and output topics
    kafka_settings  additional Kafka client settings, such as batching or authentication
    publish         a client for the output queues, or for a non-Kafka output topic;
                    input queues are always read as landed files, as Spark has no source for them
    send_bulk       a client for the search service
    """

    kafka_servers: str | None = None
    kafka_settings: Mapping[str, str] = field(default_factory=dict)
    input_topic: str = "deals.inbound"
    publish: Publisher | None = None
    send_bulk: Sender | None = None


def start_relay(
    spark: SparkSession,
    fallback_source: str | DataFrame | None,
    root: str,
    options: IngestOptions,
    services: RelayServices,
    routes: DataFrame | None = None,
) -> tuple[StreamingQuery, Outputs]:
    """Relay one transport, reading from the Kafka topic if configured, else `fallback_source`.

    `options.pace` limits the batch size. Delivery is at-least-once: offsets are committed only
    after every service has accepted the batch. Otherwise the stream fails and a restart replays
    it; the search service upserts by ID, while brokers may receive duplicates.
    """
    bulk_sink = BulkSink(root, options.bulk_size, services.send_bulk)
    sink_overrides: dict[str, list[Sink]] = {"index": [bulk_sink]}
    source = fallback_source
    servers = services.kafka_servers
    settings = services.kafka_settings
    if servers and options.transport == TOPIC:
        source_options = build_kafka_source_options(
            servers, services.input_topic, options.pace, settings
        )
        source = read_kafka_topic(spark, source_options)
    if servers and options.outbound_transport == TOPIC:
        sink_overrides["republish"] = [KafkaSink(servers, options, settings)]
    elif services.publish:
        sink_overrides["republish"] = [PublisherSink(services.publish, options, routes)]
    if source is None:
        raise ValueError(
            "there is neither a live topic nor a path of landed messages to read"
        )
    outputs = Outputs(spark, root, options, routes, replaced=sink_overrides)
    return start_ingest(outputs, source), outputs
