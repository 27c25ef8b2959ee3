"""The reject (dead-letter) table: every rejected message, with the data needed to replay it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtape.schemas import PROVENANCE_SCHEMA
from dealtape.sinks.base import FolderSink, string_schema

_STRING_COLUMNS = (
    "guid",
    "filename",
    "payload_type",
    "effective_date",
    "termination_date",
    "reason",
)
SCHEMA = (
    f"{PROVENANCE_SCHEMA}, {string_schema(*_STRING_COLUMNS)}, "
    "compressed boolean, original binary, wrapped boolean, unwrapped binary"
)


def quarantine(messages: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their `original` bytes as received.

    If the payload arrived `wrapped` in a topic record or a JSON line, `original` holds the whole
    record and `unwrapped` holds the payload extracted from it.
    """
    is_wrapped = F.isnotnull("source_record")
    return messages.filter(F.isnotnull("reason")).withColumns(
        {
            "original": F.coalesce("source_record", "raw_message"),
            "wrapped": is_wrapped,
            "unwrapped": F.when(is_wrapped, F.col("raw_message")),
        }
    )


def rejected_envelopes(rejects: DataFrame) -> DataFrame:
    """Convert reject table rows back to envelopes, keeping `reason` as `first_reason`."""
    restored_columns = {
        "raw_message": F.expr("if(wrapped, unwrapped, original)"),
        "source_record": F.expr("if(wrapped, original, NULL)"),
        "well_formed": F.col("reason") != "bad_envelope",
        "first_reason": F.col("reason"),
    }
    return rejects.withColumns(restored_columns).drop(
        "reason", "original", "wrapped", "unwrapped"
    )


def reject_sink(root: str) -> FolderSink:
    return FolderSink(f"{root}/rejects", SCHEMA, quarantine)
