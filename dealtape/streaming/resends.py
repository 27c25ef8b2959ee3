"""Streaming deduplication of resent messages."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.operators.frames import with_columns_evaluated_once
from dealtape.operators.normalize import accepted
from dealtape.options import Pace
from dealtape.schemas import PROVENANCE_COLUMNS, PROVENANCE_SCHEMA
from dealtape.sinks.base import FolderSink, string_schema
from dealtape.streaming.ingest import batch_load_id
from dealtape.streaming.runner import MaterializedView, start_stream

DEDUP_KEY = ("stream", "id", "payload_sha256")


def _is_first_in_local_batch(key: Column) -> Column:
    """Flag the first occurrence of each key within an Arrow batch (a few thousand rows)."""

    def mark_first_occurrences(keys: pa.Array) -> pa.Array:
        _, first_indices = np.unique(
            keys.dictionary_encode().indices.to_numpy(), return_index=True
        )
        is_first = np.zeros(len(keys), bool)
        is_first[first_indices] = True
        return pa.array(is_first)

    return F.arrow_udf(mark_first_occurrences, "boolean").asNondeterministic()(key)


def deduplicate_resends(
    envelopes: DataFrame, root: str, limits: Pace = Pace()
) -> MaterializedView:
    """Append each accepted message once, however many duplicates arrive and however late.

    The state store holds only a digest per message. Spark's streaming deduplication sends all
    duplicates of a message to one task, so most are dropped before the shuffle to limit skew.
    """
    message_columns = ("stream", "id", "filename", "payload_type", "payload")
    messages = with_columns_evaluated_once(
        accepted(envelopes).select(*PROVENANCE_COLUMNS, *message_columns),
        {"payload_sha256": F.sha2("payload", 256)},
    )
    locally_deduplicated = messages.filter(
        _is_first_in_local_batch(F.concat_ws(" ", "payload_sha256", "stream", "id"))
    )
    schema = f"{PROVENANCE_SCHEMA}, {string_schema(*message_columns, 'payload_sha256')}"
    sink = FolderSink(f"{root}/first_copies", schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch, batch_load_id("first_copies", batch_id))

    deduplicated = locally_deduplicated.dropDuplicates(list(DEDUP_KEY))
    query = start_stream(deduplicated, write_batch, root, "first_copies", limits)
    return MaterializedView(query, lambda: sink.read(envelopes.sparkSession))
