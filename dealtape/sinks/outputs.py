"""Configure an ingestion job's sinks under one root folder and write records to them."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtape.operators.frames import union_all
from dealtape.operators.normalize import ValidationRules, normalize, with_xml
from dealtape.options import TOPIC, IngestOptions
from dealtape.schemas import FIX, FIX_STREAM, STV, TRADE_STREAM
from dealtape.session import built_once
from dealtape.sinks.archive import archive_sink
from dealtape.sinks.base import FolderSink, Sink
from dealtape.sinks.index import index_sink
from dealtape.sinks.outbox import (
    Encoder,
    encode_as_xml,
    queue_outbox_sink,
    topic_outbox_sink,
)
from dealtape.sinks.rejects import reject_sink
from dealtape.sinks.tables import line_trace_sink, table_sink
from dealtape.sources.stores import with_typed_tags


@built_once
def _pruned_payload_columns(with_payload: bool) -> dict[str, Column]:
    """Keep each message's content at most once: as text if accepted, as received if rejected."""
    is_rejected = F.isnotnull("reason")
    return {
        "stored_bytes": F.octet_length("raw_message"),
        "payload": F.when(~is_rejected & F.lit(with_payload), F.col("payload")),
        "raw_message": F.when(is_rejected, F.col("raw_message")),
        "source_record": F.when(is_rejected, F.col("source_record")),
    }


class Outputs:
    """The sinks enabled by `options`.

    `routes` maps each feed to its path and output queue. `replaced` overrides a stage's folder
    sinks with other sinks, such as live services.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        options: IngestOptions = IngestOptions(),
        routes: DataFrame | None = None,
        encoder: Encoder = encode_as_xml,
        replaced: Mapping[str, Sequence[Sink]] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.options = options
        self.routes = routes
        self.rejects = reject_sink(root)
        self.tables = {
            stream: table_sink(root, stream, options)
            for stream in (FIX_STREAM, TRADE_STREAM)
        }
        self.line_trace = line_trace_sink(root, options)
        if options.outbound_transport == TOPIC:
            outbox = topic_outbox_sink(root, options, encoder)
        else:
            outbox = queue_outbox_sink(root, options, routes, encoder)
        self.folders: dict[str, list[FolderSink]] = {
            "rejects": [self.rejects],
            "tables": list(self.tables.values()),
            "archive": [archive_sink(root)],
            "index": [index_sink(root)],
            "republish": [outbox],
        }
        available_sinks = {**self.folders, **(replaced or {})}
        self.sinks = {stage: list(available_sinks[stage]) for stage in options.stages}
        if options.trace_lines and "tables" in self.sinks:
            self.sinks["tables"].append(self.line_trace)

        # XML is expensive to generate and large to cache, so it is only precomputed for payload
        # types that several stages store. Otherwise the stage generates it at write time.
        xml_types_by_stage = {"archive": (STV,), "republish": (FIX, STV)}
        if options.keep_payloads:
            xml_types_by_stage["tables"] = (FIX, STV)
        usage_counts = Counter(
            name for stage in self.sinks for name in xml_types_by_stage.get(stage, ())
        )
        self._shared_xml = tuple(
            sorted(name for name in usage_counts if usage_counts[name] > 1)
        )
        self._own_xml = {
            stage: tuple(
                name
                for name in xml_types_by_stage.get(stage, ())
                if usage_counts[name] == 1
            )
            for stage in self.sinks
        }

    def records(
        self,
        envelopes: DataFrame,
        with_payload: bool = False,
        rules: ValidationRules | None = None,
    ) -> DataFrame:
        """Apply the normalization steps shared by all enabled sinks to `envelopes`.

        The payload is null unless a sink stores it or `with_payload` is set.
        """
        options = self.options
        rules = rules or self.options.rules
        records = normalize(
            self._spread(envelopes, "normalize"), rules, self._shared_xml
        )
        stores_payload = (
            options.archive
            or options.republish
            or options.inline_raw
            or options.keep_payloads
        )
        pruned_df = records.withColumns(
            _pruned_payload_columns(stores_payload or with_payload)
        )
        return pruned_df.drop("plain_bytes", "computed_checksum")

    def _spread(self, df: DataFrame, stage: str) -> DataFrame:
        num_partitions = self.options.partitions.get(stage)
        return (
            df.repartition(num_partitions, "shard", "delivery_id")
            if num_partitions
            else df
        )

    def deliver(
        self, records: DataFrame, load: Column, stages: Sequence[str] = ()
    ) -> None:
        """Write cached or materialized records to the sinks concurrently and await all writes."""
        self.for_each_sink(
            records, lambda sink, df: sink.write(df, load), stages or self.sinks
        )

    def replace(self, records: DataFrame, loads: DataFrame) -> None:
        """Overwrite the contents of `loads` with `records`, each of which carries its load name."""
        self.for_each_sink(
            records, lambda sink, df: sink.replace(df, loads), self.sinks
        )

    def for_each_sink(
        self,
        records: DataFrame,
        action: Callable[[Sink, DataFrame], None],
        stages: Iterable[str],
    ) -> None:
        """Call `action` concurrently for each sink in `stages`, passing that stage's records."""
        stage_sinks = [(stage, sink) for stage in stages for sink in self.sinks[stage]]

        def write(stage: str, sink: Sink) -> None:
            partitioned_df = self._spread(records, stage)
            action(
                sink, with_xml(partitioned_df, self._own_xml[stage], self.options.rules)
            )

        with ThreadPoolExecutor(max(len(stage_sinks), 1)) as pool:
            with_job_context = inheritable_thread_target(records.sparkSession)
            futures = [
                pool.submit(with_job_context(write), stage, sink)
                for stage, sink in stage_sinks
            ]
        for future in futures:
            future.result()

    def read(self, stage: str) -> DataFrame:
        """Read a stage's folder sinks. The result is empty if the stage never ran."""
        return union_all(*(sink.read(self.spark) for sink in self.folders[stage]))

    def register_tables(
        self, fix_view: str = "fix_table", trade_view: str = "trade_table"
    ) -> None:
        """Register the Parquet tables as temp views, with typed times and dates in the FIX view."""
        with_typed_tags(
            self.tables[FIX_STREAM].read(self.spark)
        ).createOrReplaceTempView(fix_view)
        self.tables[TRADE_STREAM].read(self.spark).createOrReplaceTempView(trade_view)
