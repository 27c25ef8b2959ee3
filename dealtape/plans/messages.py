"""Jobs that decode envelopes and parse FIX, STV and XML payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dealtape.operators import fix_tables, normalize, stv_tables, trade_tables
from dealtape.sources import envelopes
from dealtape.sources.tables import read_queue_envelopes, read_table

_DATE_COLUMNS = ("effective_date", "termination_date")


def decode_map_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the six named entries of each map message into envelope columns."""
    decoded = envelopes.decode_map_envelope(read_table(spark, data_dir, "map_messages"))
    return decoded.select(
        "message_id",
        "guid",
        "filename",
        "payload_type",
        "compressed",
        "raw_message",
        *_DATE_COLUMNS
    )


def decode_text_envelope(
    spark: SparkSession, data_dir: str, payload_type: str = "XML"
) -> DataFrame:
    """Wrap each plain text message in an envelope, using its content hash as the guid."""
    messages = read_table(spark, data_dir, "text_messages")
    return envelopes.decode_text_envelope(messages, payload_type).select(
        "message_id", "feed", "guid", "payload_type", "raw_message", *_DATE_COLUMNS
    )


def decode_delimited_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each topic record into its four fields, or flag it as malformed."""
    decoded = envelopes.decode_delimited_envelope(
        read_table(spark, data_dir, "topic_records")
    )
    return decoded.selectExpr(
        "shard",
        "delivery_id AS seq",
        "well_formed",
        "guid",
        "filename",
        "payload_type",
        "string(raw_message) AS payload",
    )


def custom_decoder(
    spark: SparkSession,
    data_dir: str,
    decoder: envelopes.Decoder = envelopes.decode_text_by_content,
) -> DataFrame:
    """Decode text messages with a custom decoder, then apply standard validation and routing."""
    decoded = envelopes.apply_custom_decoder(
        read_table(spark, data_dir, "text_messages"), decoder
    )
    return normalize.normalize(decoded, convert=()).select(
        "message_id", "id", "payload_type", "stream", "tag35", "reason"
    )


def decompress_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each queue payload to text, decompressing it if needed, and identify its format."""
    return normalize.decompress_payloads(
        read_queue_envelopes(spark, data_dir)
    ).selectExpr(
        "delivery_id",
        "compressed",
        "payload_format",
        "payload",
        "bigint(length(raw_message)) AS stored_bytes",
        "plain_bytes",
    )


def fix_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode FIX messages into one row per field, so that any tag can be queried."""
    return fix_tables.fix_fields(read_queue_envelopes(spark, data_dir))


def fix_tags(
    spark: SparkSession,
    data_dir: str,
    tags: Sequence[int] = (8, 1, 11, 34, 55, 56, 58, 448, 10),
) -> DataFrame:
    """Extract the requested tags from each FIX message, one column per tag."""
    return fix_tables.fix_tags(read_queue_envelopes(spark, data_dir), tags)


def fix_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the framing, checksum and declared body length of every FIX message."""
    return fix_tables.fix_validate(read_queue_envelopes(spark, data_dir))


def fix_to_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert FIX messages to XML documents with header, body and trailer."""
    return fix_tables.fix_to_xml(read_queue_envelopes(spark, data_dir))


def fix_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every leg of multi-leg FIX messages; tables and indexes keep only the first."""
    return fix_tables.fix_legs(read_queue_envelopes(spark, data_dir))


def fix_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested party groups of FIX messages into parties, roles and sub-ids."""
    return fix_tables.fix_parties(read_queue_envelopes(spark, data_dir))


def stv_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode STV messages into one row per line, with its kind, key and value."""
    return stv_tables.stv_entries(read_queue_envelopes(spark, data_dir))


def stv_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scalar properties of STV messages, with their converted and full values."""
    return stv_tables.stv_properties(read_queue_envelopes(spark, data_dir))


def stv_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the indexed keys of each STV message into named arrays."""
    return stv_tables.stv_arrays(read_queue_envelopes(spark, data_dir))


def stv_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the dotted keys of each STV message into named objects."""
    return stv_tables.stv_objects(read_queue_envelopes(spark, data_dir))


def stv_to_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert STV messages to XML documents: properties, then arrays, then objects."""
    return stv_tables.stv_to_xml(read_queue_envelopes(spark, data_dir))


def xml_trade_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed trade fields from XML payloads and flag malformed payloads."""
    return trade_tables.xml_trade_fields(read_queue_envelopes(spark, data_dir))
