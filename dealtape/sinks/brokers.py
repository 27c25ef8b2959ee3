"""Sinks that republish to message brokers. A publish error fails the batch, which is replayed."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row

from dealtape.options import TOPIC, IngestOptions
from dealtape.sinks.base import Sink
from dealtape.sinks.outbox import (
    Encoder,
    encode_as_xml,
    republish_queue,
    republish_topic,
)

# Publishes one partition of (destination, body) rows and blocks until the broker acknowledges all.
Publisher = Callable[[Iterator[Row]], None]


@dataclass(frozen=True)
class KafkaSink(Sink):
    """Republishes to a Kafka topic with at-least-once delivery. Requires Spark's Kafka connector.

    `settings` holds Kafka producer configs, such as `linger.ms`, which override the defaults.
    """

    servers: str
    options: IngestOptions
    settings: Mapping[str, str] = field(default_factory=dict)
    encoder: Encoder = encode_as_xml

    def rows(self, records: DataFrame) -> DataFrame:
        outbound = republish_topic(records, self.options.output_topic, self.encoder)
        return outbound.selectExpr("topic", "message_key AS key", "body AS value")

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.compression.type": "snappy" if self.options.compress else "none",
            **{f"kafka.{name}": value for name, value in self.settings.items()},
        }

    def write(self, records: DataFrame, load: Column) -> None:
        self.rows(records).write.format("kafka").options(**self.writer_options()).save()


@dataclass(frozen=True)
class PublisherSink(Sink):
    """Republishes to queues or a topic via a custom broker client, with at-least-once delivery."""

    publish: Publisher
    options: IngestOptions
    routes: DataFrame | None
    encoder: Encoder = encode_as_xml

    def write(self, records: DataFrame, load: Column) -> None:
        if self.options.outbound_transport == TOPIC:
            outbound = republish_topic(records, self.options.output_topic, self.encoder)
            outbound = outbound.selectExpr("topic AS destination", "body")
        else:
            outbound = republish_queue(records, self.routes, self.encoder)
        outbound.select("destination", "body").foreachPartition(self.publish)
