"""Raw archive sink: one row per accepted message, partitioned by stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.operators import ordered
from dealtape.schemas import ARRIVAL_ORDER, FIX_STREAM, PROVENANCE_SCHEMA
from dealtape.sinks.base import FolderSink

SCHEMA = (
    f"{PROVENANCE_SCHEMA}, id string, content string, form_bytes int, stream string"
)


def archive_rows(records: DataFrame) -> DataFrame:
    """Add `content` to accepted records: the payload, prefixed with the XML message for trades."""
    xml_prefix = F.when(F.col("stream") == FIX_STREAM, "").otherwise(
        F.col("xml_message")
    )
    return records.filter(F.isnull("reason")).withColumns(
        {
            "content": F.concat(xml_prefix, "payload"),
            "form_bytes": F.octet_length(xml_prefix),
        }
    )


def archived_payload() -> Column:
    """Extract the payload from an archive row by stripping the XML prefix."""
    return F.substr(F.col("content").cast("binary"), F.col("form_bytes") + 1).cast(
        "string"
    )


def archive_sink(root: str) -> FolderSink:
    return FolderSink(
        f"{root}/archive", SCHEMA, archive_rows, split_by=("stream",), by_day=True
    )


def archive_versions(messages: DataFrame) -> DataFrame:
    """Version messages per stream and id in arrival order, naming them id, id(0), id(1), ...

    Accepts archive rows or accepted messages. A null id is replaced with the string `null`.
    """
    keyed = messages.select(
        *ARRIVAL_ORDER, "stream", F.coalesce("id", F.lit("null")).alias("id")
    )
    measures = {"version": ordered.row_number(), "versions": ordered.group_size()}
    return ordered.with_window_measures(
        keyed, ["stream", "id"], ARRIVAL_ORDER, measures
    ).selectExpr(
        "delivery_id",
        "stream",
        "id",
        "version",
        "versions",
        "if(version = 1, id, concat(id, '(', version - 2, ')')) AS archive_name",
    )
