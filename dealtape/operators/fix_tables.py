"""Parse FIX messages into message, field, leg and party tables without a shuffle."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.functions import fix
from dealtape.functions.fix import SOH
from dealtape.functions.values import compact_date, fix_time, number, whole_number
from dealtape.operators.frames import first_per_key
from dealtape.operators.normalize import (
    accepted,
    decompress_payloads,
    filter_by_format,
    xml_form,
)
from dealtape.schemas import ARRIVAL_ORDER, FIX
from dealtape.session import built_once

# Message types (tag 35).
ORDER = "D"
REPLACE = "G"
CANCEL = "F"
EXECUTION_REPORT = "8"
QUOTE_REQUEST = "R"
QUOTE = "S"
QUOTE_ANSWER = "AJ"
SESSION_TYPES = ("0", "A", "5")

# String fields, mapped to their tags. Missing fields default to "".
TEXT_FIELDS = {
    "request_id": 11,
    "exec_id": 17,
    "msg_type": 35,
    "order_id": 37,
    "status": 39,
    "order_type": 40,
    "follows": 41,
    "resend_flag": 43,
    "sender": 49,
    "side": 54,
    "symbol": 55,
    "target": 56,
    "time_in_force": 59,
    "quote_id": 117,
    "quote_request_id": 131,
    "exec_type": 150,
    "leg_security_type": 609,
    "answer": 694,
}

# Typed fields, mapped to (tag, parser). Missing or unparseable values are null.
TYPED_FIELDS = {
    "fill_price": (31, number),
    "fill_quantity": (32, number),
    "sequence_no": (34, whole_number),
    "quantity": (38, number),
    "limit_price": (44, number),
    "sent_at": (52, fix_time),
    "transacted_at": (60, fix_time),
    "trade_date": (75, compact_date),
    "bid": (132, number),
    "offer": (133, number),
    "open_quantity": (151, number),
}

# Sort keys that put a counterparty's messages in the order they were sent.
SEND_ORDERING = ("sent_at", "sequence_no", *ARRIVAL_ORDER)


@built_once
def _field_text(name: str) -> Column:
    return fix.tag("payload", TEXT_FIELDS.get(name) or TYPED_FIELDS[name][0]).alias(
        name
    )


@built_once
def _field_value(name: str) -> Column:
    return TYPED_FIELDS[name][1](F.col(name)) if name in TYPED_FIELDS else F.col(name)


@built_once
def _type_prefilter(types: tuple[str, ...]) -> Column:
    raw_text = F.col("raw_message").cast("string")
    type_predicates = (
        raw_text.contains(f"{SOH}35={msg_type}{SOH}") for msg_type in types
    )
    return reduce(or_, type_predicates, F.col("compressed"))


def extract_fix_columns(
    envelopes: DataFrame, field_names: Sequence[str], types: Sequence[str] = ()
) -> DataFrame:
    """Extract the feed, arrival columns, `msg_type` and named fields from accepted FIX messages.

    With `types`, only those message types are returned; most others are dropped before validation.
    """
    field_names = list(dict.fromkeys(["msg_type", *field_names]))
    if types:
        envelopes = envelopes.filter(_type_prefilter(tuple(types)))
    raw_fields = accepted(envelopes, FIX).select(
        "feed", *ARRIVAL_ORDER, *map(_field_text, field_names)
    )
    parsed_struct = F.struct(*(_field_value(name).alias(name) for name in field_names))
    messages = raw_fields.select(
        "feed", *ARRIVAL_ORDER, F.inline(F.array(parsed_struct))
    )
    return messages.filter(F.col("msg_type").isin(*types)) if types else messages


def deduplicate_by_arrival(messages: DataFrame, key: str) -> DataFrame:
    """Keep the first message to arrive for each `key`, dropping messages with an empty key."""
    return first_per_key(messages.filter(F.col(key) != ""), [key], ARRIVAL_ORDER)


def fix_fields(envelopes: DataFrame) -> DataFrame:
    """Explode accepted FIX messages into one row per field, keeping positions and repeated tags."""
    exploded = accepted(envelopes, FIX).select(
        "delivery_id", "id", F.posexplode(fix.fields("payload")).alias("at", "field")
    )
    return exploded.select(
        "delivery_id",
        "id",
        (F.col("at") + 1).alias("pos"),
        fix.field_section("field").alias("section"),
        fix.field_tag("field").cast("int").alias("tag"),
        fix.field_value("field").alias("value"),
    )


def fix_tags(envelopes: DataFrame, tags: Sequence[int]) -> DataFrame:
    """Return one row per accepted FIX message, with a `tagN` column for each requested tag."""
    columns = (
        fix.tag("payload", tag_number).alias(f"tag{tag_number}") for tag_number in tags
    )
    return accepted(envelopes, FIX).select("delivery_id", "id", *columns)


def fix_to_xml(envelopes: DataFrame) -> DataFrame:
    """Convert each accepted FIX message to an XML document."""
    return accepted(envelopes, FIX).select(
        "delivery_id", "id", xml_form(FIX).alias("xml_message")
    )


def fix_validate(envelopes: DataFrame) -> DataFrame:
    """Compare the declared and computed checksum and body length of every readable FIX payload."""
    readable = decompress_payloads(filter_by_format(envelopes, FIX)).filter(
        F.isnotnull("payload")
    )
    well_framed = F.isnotnull("computed_checksum")
    framed = readable.select(
        "delivery_id",
        "computed_checksum",
        F.when(well_framed, F.col("payload")).alias("message"),
    )
    with_check_values = framed.withColumns(
        {
            "declared_checksum": fix.declared_checksum("message"),
            "declared_length": whole_number(fix.tag("message", 9)),
            "computed_length": fix.body_length("message"),
        }
    )
    return with_check_values.select(
        "delivery_id",
        well_framed.alias("well_framed"),
        "declared_checksum",
        "computed_checksum",
        "declared_length",
        "computed_length",
        F.expr("(declared_length = computed_length) IS TRUE AS length_ok"),
        F.expr("(declared_checksum = computed_checksum) IS TRUE AS valid"),
    )


def _prefilter_by_tag(envelopes: DataFrame, tag_number: int) -> DataFrame:
    """Return accepted FIX messages, skipping uncompressed ones that do not contain the tag."""
    contains_tag = F.col("raw_message").cast("string").contains(f"{SOH}{tag_number}=")
    return accepted(envelopes.filter(F.col("compressed") | contains_tag), FIX)


def _split_on_tag(text: Column | str, tag_number: int) -> Column:
    """Split `text` into one segment per occurrence of the tag, each starting with the tag's value."""
    segments = F.split(text, f"{SOH}{tag_number}=")
    return F.slice(segments, 2, F.size(segments))


def fix_legs(envelopes: DataFrame) -> DataFrame:
    """Return one row per leg. A leg spans from a tag 600 to the next, or to the message's end."""
    messages = _prefilter_by_tag(envelopes, 600).select(
        "delivery_id",
        _split_on_tag("payload", 600).alias("legs"),
        fix.tag("payload", 555).alias("declared"),
    )
    count_ok = whole_number(F.col("declared")).eqNullSafe(F.size("legs"))
    legs = messages.withColumn("count_ok", count_ok).select(
        "delivery_id", "count_ok", F.posexplode_outer("legs").alias("at", "leg")
    )
    leg = F.col("leg")
    raw_fields = legs.filter(leg.isNotNull()).select(
        "delivery_id",
        (F.col("at") + 1).alias("leg_no"),
        F.substring_index(leg, SOH, 1).alias("symbol"),
        fix.tag_or_null(leg, 609).alias("security_type"),
        fix.tag_or_null(leg, 624).alias("side"),
        fix.tag_or_null(leg, 556).alias("ccy"),
        fix.tag(leg, 685).alias("quantity"),
        fix.tag(leg, 566).alias("price"),
        "count_ok",
    )
    return raw_fields.withColumns(
        {name: number(F.col(name)) for name in ("quantity", "price")}
    )


def fix_parties(envelopes: DataFrame) -> DataFrame:
    """Return one row per party sub-ID, or one row with `sub_no` 0 for a party that has none.

    A party starts at tag 448 and continues while the tags belong to the Parties repeating group.
    """
    party_pattern = r"\x01448=([^\x01]*(?:\x01(?:447|452|802|523|803)=[^\x01]*)*+)"
    parties = _prefilter_by_tag(envelopes, 448).select(
        "delivery_id",
        F.posexplode(F.regexp_extract_all("payload", F.lit(party_pattern))).alias(
            "at", "party"
        ),
    )
    party_sub_ids = parties.select(
        "delivery_id",
        (F.col("at") + 1).alias("party_no"),
        F.substring_index("party", SOH, 1).alias("party_id"),
        fix.tag_or_null(F.col("party"), 452).alias("party_role"),
        F.posexplode_outer(_split_on_tag("party", 523)).alias("sub_at", "sub"),
    )
    sub_id, next_field = (F.get(F.split("sub", SOH), i) for i in (0, 1))
    return party_sub_ids.select(
        "delivery_id",
        "party_no",
        F.coalesce(F.col("sub_at") + 1, F.lit(0)).alias("sub_no"),
        "party_id",
        "party_role",
        sub_id.alias("sub_id"),
        F.when(next_field.startswith("803="), fix.field_value(next_field)).alias(
            "sub_type"
        ),
    )
