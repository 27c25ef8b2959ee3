"""Decoders that convert each message format to envelopes, for both batch and streaming input.

A decoder preserves the provenance columns and outputs the columns in `schemas.ENVELOPE_FIELDS`,
plus three more:

well_formed    whether the message could be parsed
compressed     whether raw_message needs to be decompressed
source_record  the message as received, if the envelope had to be extracted from it
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.functions.payloads import is_compressed
from dealtape.functions.text import TRIM_CHARS, concat_parts, decode_utf8
from dealtape.operators.frames import union_all, with_columns_evaluated_once
from dealtape.schemas import ENVELOPE_FIELDS

Decoder = Callable[[DataFrame], DataFrame]

TOPIC_FEED_NAME = "topic"
DELIMITER = "::::::"

# Maps each envelope column to its field name in map messages and JSON exports.
WIRE_FIELD_NAMES = {
    name: "type" if name == "payload_type" else name for name in ENVELOPE_FIELDS
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def _typed_null(data_type: str) -> Column:
    return F.expr(f"CAST(NULL AS {data_type})")


def as_envelopes(rows: DataFrame) -> DataFrame:
    """Add missing default columns to rows with envelope fields, such as landed queue messages."""
    defaults = {
        "shard": _typed_null("int"),
        "ingest_ts": _typed_null("timestamp_ntz"),
        "well_formed": F.lit(True),
        "compressed": is_compressed(F.col("payload_type")),
        "source_record": _typed_null("binary"),
    }
    existing_columns = set(rows.columns)
    return rows.withColumns(
        {name: defaults[name] for name in defaults if name not in existing_columns}
    )


def apply_custom_decoder(messages: DataFrame, decoder: Decoder) -> DataFrame:
    """Apply a user-supplied decoder, failing fast if its output lacks the envelope schema."""
    decoded_df = decoder(messages)
    column_types = dict(decoded_df.dtypes)
    missing_columns = [
        f"{name} {dtype}"
        for name, dtype in ENVELOPE_FIELDS.items()
        if column_types.get(name) != dtype
    ]
    if missing_columns:
        raise ValueError(
            f"the decoder's output lacks envelope columns: {', '.join(missing_columns)}"
        )
    return as_envelopes(decoded_df)


def decode_map_envelope(messages: DataFrame) -> DataFrame:
    """Extract the six envelope fields from map messages, using the last entry for duplicate names.

    The payload is read from `bytes_value` if its type indicates compression, and from `text_value`
    otherwise.
    """
    reversed_entries = F.reverse("entries")
    entry_names = reversed_entries["entry_name"]
    entries = {
        name: F.get(
            reversed_entries, (F.array_position(entry_names, wire_name) - 1).cast("int")
        )
        for name, wire_name in WIRE_FIELD_NAMES.items()
    }
    columns = {name: entry["text_value"] for name, entry in entries.items()}
    columns["raw_message"] = F.when(
        is_compressed(columns["payload_type"]), entries["raw_message"]["bytes_value"]
    ).otherwise(columns["raw_message"].cast("binary"))
    decoded_df = messages.withColumns({"delivery_id": F.col("message_id"), **columns})
    return as_envelopes(decoded_df.drop("entries"))


def _build_text_envelopes(
    messages: DataFrame, guid: Column, payload_type: Column, body: Column
) -> DataFrame:
    columns = {name: _typed_null(dtype) for name, dtype in ENVELOPE_FIELDS.items()}
    columns.update(
        guid=guid, payload_type=payload_type, raw_message=body.cast("binary")
    )
    decoded_df = messages.withColumns({"delivery_id": F.col("message_id"), **columns})
    return as_envelopes(decoded_df.drop("body_text"))


def decode_text_envelope(messages: DataFrame, payload_type: str = "XML") -> DataFrame:
    """Wrap plain text messages of one known type. The guid is the SHA-256 of the text."""
    body = F.col("body_text")
    return _build_text_envelopes(messages, F.sha2(body, 256), F.lit(payload_type), body)


def decode_text_by_content(messages: DataFrame) -> DataFrame:
    """Wrap plain text messages of mixed types, inferring each message's type from its prefix."""
    body = F.ltrim("body_text", F.lit(TRIM_CHARS))
    payload_type = (
        F.when(body.startswith("8=FIX"), "FIX")
        .when(body.startswith("{"), "TXT")
        .when(body.startswith("<"), "XML")
    )
    guid = concat_parts(F.col("feed"), "-", F.col("message_id").cast("string"))
    return _build_text_envelopes(messages, guid, payload_type, body)


def decode_delimited_envelope(
    records: DataFrame, feed: str = TOPIC_FEED_NAME
) -> DataFrame:
    """Split topic records into guid, filename, type and payload.

    Trailing empty fields are ignored, so trailing delimiters are allowed, but the payload must not
    be empty. Topic records have no dates and are never compressed, regardless of their type.
    """
    text = decode_utf8(F.col("record_value"))
    split_df = with_columns_evaluated_once(
        records, {"pieces": F.split(text, DELIMITER, limit=5)}
    )
    guid, filename, payload_type, payload, rest = (F.get("pieces", i) for i in range(5))
    has_no_extra_fields = rest.isNull() | (F.replace(rest, F.lit(DELIMITER)) == "")
    well_formed = F.coalesce((payload != "") & has_no_extra_fields, F.lit(False))
    return split_df.select(
        F.lit(feed).alias("feed"),
        "shard",
        F.col("seq").alias("delivery_id"),
        "ingest_ts",
        F.when(well_formed, guid).alias("guid"),
        F.when(well_formed, filename).alias("filename"),
        F.when(well_formed, payload_type).alias("payload_type"),
        F.when(well_formed, payload).cast("binary").alias("raw_message"),
        _typed_null("string").alias("effective_date"),
        _typed_null("string").alias("termination_date"),
        well_formed.alias("well_formed"),
        F.lit(False).alias("compressed"),
        F.col("record_value").alias("source_record"),
    )


def decode_json_envelope(lines: DataFrame) -> DataFrame:
    """Parse lines that each hold one JSON object with string fields and a base64-encoded payload.

    `from_json` coerces numbers to strings and ignores anything after the first value. To check
    their types, fields are parsed as variants. To detect trailing content, each line is parsed as
    the first element of an array whose second element is a sentinel holding the line's hash: the
    sentinel stays in that position only if the line is exactly one value. Only the payload is
    parsed as a string, because variants have a size limit.
    """
    metadata_fields = [
        wire_name
        for wire_name in WIRE_FIELD_NAMES.values()
        if wire_name != "raw_message"
    ]
    fields_ddl = ", ".join(
        [
            *(f"{wire_name}: variant" for wire_name in metadata_fields),
            "raw_message: string",
        ]
    )
    line_hash = F.xxhash64("line_text")
    json_array = concat_parts(
        "[", F.col("line_text"), ',{"guid":', line_hash.cast("string"), "}]"
    )
    parsed_array = F.from_json(
        json_array, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS
    )
    parsed_df = with_columns_evaluated_once(lines, {"parsed": parsed_array})

    envelope = F.get("parsed", 0)
    sentinel = F.get("parsed", 1)
    string_columns = {
        name: envelope[wire_name].try_cast("string")
        for name, wire_name in WIRE_FIELD_NAMES.items()
    }
    field_types = F.array(
        *(F.schema_of_variant(envelope[wire_name]) for wire_name in metadata_fields)
    )
    invalid_types = F.array_except(
        field_types, F.array(F.lit("STRING"), F.lit("VOID"), _typed_null("string"))
    )
    is_single_valid_object = (
        (F.size("parsed") == 2)
        & envelope.isNotNull()
        & (sentinel["guid"].try_cast("bigint") == line_hash)
        & (F.size(invalid_types) == 0)
    )
    extracted_df = with_columns_evaluated_once(
        parsed_df, {**string_columns, "one_object": is_single_valid_object}
    )

    encoded_payload = F.col("raw_message")
    # `true` and some numbers look like base64 once coerced. Only a JSON string parses as binary.
    binary_payload = F.from_json(
        "line_text", "raw_message binary", _STRICT_JSON_OPTIONS
    )["raw_message"]
    is_base64 = (
        (F.octet_length(encoded_payload) % 4 == 0)
        & encoded_payload.rlike(r"\A[A-Za-z0-9+/]*={0,2}\z")
        & (
            ~encoded_payload.rlike(r"\A(?:true|[0-9eE+]++)\z")
            | binary_payload.isNotNull()
        )
    )
    well_formed = F.coalesce(
        F.col("one_object") & (encoded_payload.isNull() | is_base64), F.lit(False)
    )
    validated_df = with_columns_evaluated_once(
        extracted_df, {"well_formed": well_formed}
    )
    columns = {
        name: F.when(F.col("well_formed"), F.col(name)) for name in ENVELOPE_FIELDS
    }
    columns.update(
        raw_message=F.unbase64(columns["raw_message"]),
        delivery_id=F.col("line_id"),
        source_record=F.col("line_text").cast("binary"),
    )
    return as_envelopes(
        validated_df.withColumns(columns).drop("line_text", "parsed", "one_object")
    )


class MessageKind(NamedTuple):
    """A message format: the landed table that defines its schema, and its decoder.

    Map, text and JSON messages have independent ID sequences, so each kind gets its own `shard`.
    Otherwise, equal IDs on the same feed would be mistaken for the same delivery.
    """

    table: str
    decoder: Decoder
    shard: int | None = None


MESSAGE_KINDS = {
    "envelope": MessageKind("queue_messages", as_envelopes),
    "delimited": MessageKind("topic_records", decode_delimited_envelope),
    "map": MessageKind("map_messages", decode_map_envelope, shard=1),
    "text": MessageKind("text_messages", decode_text_envelope, shard=2),
    "json": MessageKind("landed_lines", decode_json_envelope, shard=3),
}


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union the envelopes of several feeds, without deduplicating."""
    return union_all(*feeds)
