"""Configuration options for ingestion jobs."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from dealtape.operators.normalize import STRICT_RULES, ValidationRules
from dealtape.sources.envelopes import MESSAGE_KINDS, MessageKind

QUEUE = "queue"
TOPIC = "topic"

MAX_PATHS = 6

# Stages that write records to a sink, in write order.
SINK_STAGES = ("rejects", "tables", "archive", "index", "republish")


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limits and trigger interval for a stream.

    files_per_batch    maximum landed files per batch; None limits by bytes instead
    bytes_per_batch    approximate maximum bytes of landed files per batch; None means 128 MiB
                       per core
    records_per_batch  maximum records read from a broker per batch
    every_seconds      trigger interval; None processes the available input and stops
    bytes_per_task     approximate maximum bytes per task when ingesting landed files or reading
                       text tables back; a Parquet row group is never split
    """

    files_per_batch: int | None = None
    bytes_per_batch: int | None = None
    records_per_batch: int = 5_000_000
    every_seconds: float | None = None
    bytes_per_task: int = 16 << 20


@dataclass(frozen=True)
class IngestOptions:
    """Configuration for a single ingestion job.

    name              identifies the job's checkpoint and outputs; must not change across restarts
    transport         source transport: `queue` or `topic`
    decoder           message format: `envelope`, `map`, `text` or `json` for queues, and
                      `delimited` for the topic; defaults to the first listed for the transport
    republish_to      `queue` or `topic`; defaults to the source transport
    paths             read the queues routed to paths 1 through this value; values outside 0 to 6
                      are treated as 6. If None, or if there are no routes, all feeds are read
    normalize         if False, drain the source and disable all downstream stages
    inline_raw        add the payload, without commas and line breaks, to each table row
    keep_payloads     add the raw payload and its XML representation to each Parquet table row
    table_format      `parquet`, or `text` for headerless comma-delimited lines
    trace_lines       for text tables, also write delivery-to-line lineage to Parquet
    compress          compress republished messages
    partitions        partition count by stage (`normalize` or a sink stage); defaults to the input's
    """

    name: str = "ingest"
    transport: str = QUEUE
    decoder: str | None = None
    republish_to: str | None = None
    paths: int | None = 1
    normalize: bool = True
    tables: bool = True
    archive: bool = False
    index: bool = True
    republish: bool = True
    inline_raw: bool = False
    keep_payloads: bool = False
    table_format: str = "parquet"
    trace_lines: bool = False
    records_per_file: int = 20_000
    bulk_size: int = 100
    output_topic: str = "deals.outbound"
    compress: bool = True
    partitions: Mapping[str, int] = field(default_factory=dict)
    pace: Pace = Pace()
    rules: ValidationRules = STRICT_RULES

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", self.name):
            raise ValueError(f"the name {self.name!r} can't be used in a folder name")
        if unknown := {self.transport, self.outbound_transport} - {QUEUE, TOPIC}:
            raise ValueError(f"unknown transport {unknown.pop()!r}")
        if self.decoder not in (None, *MESSAGE_KINDS):
            raise ValueError(f"unknown decoder {self.decoder!r}")
        if self.table_format not in ("parquet", "text"):
            raise ValueError(f"unknown table format {self.table_format!r}")
        if unknown := set(self.partitions) - {"normalize", *SINK_STAGES}:
            raise ValueError(f"unknown stages in partitions: {sorted(unknown)}")

    @property
    def outbound_transport(self) -> str:
        return self.republish_to or self.transport

    @property
    def message_kind(self) -> MessageKind:
        default_decoder = "delimited" if self.transport == TOPIC else "envelope"
        return MESSAGE_KINDS[self.decoder or default_decoder]

    @property
    def last_path(self) -> int | None:
        """The highest path number to read."""
        if self.paths is None or 0 <= self.paths <= MAX_PATHS:
            return self.paths
        return MAX_PATHS

    @property
    def stages(self) -> tuple[str, ...]:
        """The enabled sink stages. Rejects are always written when normalization is enabled."""
        if not self.normalize:
            return ()
        return tuple(
            name for name in SINK_STAGES if name == "rejects" or getattr(self, name)
        )


def select_stages(*stages: str, **options) -> IngestOptions:
    """Build options for a job that reads all feeds and writes only rejects and the given stages."""
    stage_flags = {name: name in stages for name in SINK_STAGES if name != "rejects"}
    return IngestOptions(**{"paths": None, **stage_flags, **options})
