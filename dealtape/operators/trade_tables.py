"""Extract typed trade fields from STV and XML messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.functions import stv
from dealtape.functions.text import empty_to_null, trim
from dealtape.functions.values import number, offset_time, whole_number
from dealtape.functions.xml import parse_deal
from dealtape.operators.frames import last_per_key, with_columns_evaluated_once
from dealtape.operators.normalize import accepted
from dealtape.schemas import ARRIVAL_ORDER, STV, XML
from dealtape.session import built_once

# Maps each field to its source STV property or XML element. Missing or blank values become null.
FIELDS = {
    "origin": "Origin",
    "revision": "Revision",
    "event_kind": "EventKind",
    "product": "Product",
    "portfolio": "Portfolio",
    "party": "Party",
    "party_label": "PartyLabel",
    "notional": "Notional",
    "ccy": "Ccy",
    "executed_at": "ExecutedAt",
    "exec_ref": "ExecRef",
    "parent_ref": "ParentRef",
    "cleared": "Cleared",
    "channel": "Channel",
    "report_ref": "ReportRef",
    "needs_review": "NeedsReview",
}
FIELD_PARSERS = {
    "revision": whole_number,
    "notional": number,
    "executed_at": offset_time,
}

# Maps each list field to its source STV array.
LIST_FIELDS = {
    "leg_dates": "LegDate",
    "leg_ccys": "LegCcy",
    "leg_amounts": "LegAmount",
    "linked_refs": "LinkedRef",
}

# Sort order for a trade's messages; the last one is the current revision.
REVISION_ORDER = ("revision", *ARRIVAL_ORDER)


@built_once
def _stv_lines() -> Column:
    return F.reverse(
        stv.lines(F.when(F.col("payload_format") == STV, F.col("payload")))
    )


@built_once
def _stv_keys() -> Column:
    return F.transform("lines", lambda line: stv.key(line))


@built_once
def _stv_source(name: str) -> Column:
    """Return the source line for a scalar field, or the source lines for a list field."""
    if name in LIST_FIELDS:
        prefix = f"{LIST_FIELDS[name]}["
        return F.reverse(
            F.filter("lines", lambda _line, i: F.get("keys", i).startswith(prefix))
        )
    return F.get("lines", (F.array_position("keys", FIELDS[name]) - 1).cast("int"))


@built_once
def _stv_text(name: str) -> Column:
    if name in LIST_FIELDS:
        return F.transform(name, lambda line: trim(stv.value(line)))
    return stv.value(F.col(name))


@built_once
def _clean_field(name: str) -> Column:
    return empty_to_null(trim(name))


@built_once
def _parse_field(name: str) -> Column:
    return FIELD_PARSERS[name](F.col(name))


def _with_stv_texts(messages: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add each field's raw text. Lines are searched in reverse so the last occurrence is used."""
    keyed_df = messages.withColumn("lines", _stv_lines()).withColumn(
        "keys", _stv_keys()
    )
    source_lines_df = with_columns_evaluated_once(
        keyed_df, {name: _stv_source(name) for name in field_names}
    )
    return source_lines_df.withColumns({name: _stv_text(name) for name in field_names})


def _with_parsed_deal(messages: DataFrame, field_names: Sequence[str]) -> DataFrame:
    xml_payload = F.when(F.col("payload_format") == XML, F.col("payload"))
    return messages.withColumn(
        "deal", parse_deal(xml_payload, [FIELDS[name] for name in field_names])
    )


def _xml_texts(field_names: Sequence[str]) -> dict[str, Column]:
    return {name: F.get("deal.texts", i) for i, name in enumerate(field_names)}


def _clean_and_parse_fields(raw_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    cleaned_df = raw_df.withColumns(
        {name: _clean_field(name) for name in field_names if name in FIELDS}
    )
    return cleaned_df.withColumns(
        {name: _parse_field(name) for name in field_names if name in FIELD_PARSERS}
    )


def with_stv_fields(messages: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add the given scalar and list fields, plus `lines` and `keys`, to accepted STV messages."""
    return _clean_and_parse_fields(_with_stv_texts(messages, field_names), field_names)


def xml_trade_fields(envelopes: DataFrame) -> DataFrame:
    """Extract the main fields of each accepted XML message; all are null if it is malformed."""
    field_names = [
        "revision",
        "product",
        "party",
        "party_label",
        "ccy",
        "notional",
        "executed_at",
    ]
    raw_df = _with_parsed_deal(accepted(envelopes, XML), field_names).withColumns(
        _xml_texts(field_names)
    )
    deals_df = _clean_and_parse_fields(raw_df, field_names)
    well_formed = F.isnotnull("deal").alias("well_formed")
    return deals_df.select("delivery_id", "id", well_formed, *field_names, "deal.legs")


def trade_messages(envelopes: DataFrame, *formats: str) -> DataFrame:
    """Return accepted messages in the given formats with a non-null guid, renamed to `trade_id`."""
    accepted_df = accepted(envelopes.filter(F.isnotnull("guid")), *formats)
    return accepted_df.withColumnRenamed("guid", "trade_id")


def bookings(envelopes: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Return the given fields from each STV trade's latest revision, including cancelled trades."""
    field_names = list(dict.fromkeys(["revision", *field_names]))
    messages = with_stv_fields(trade_messages(envelopes, STV), field_names)
    return last_per_key(
        messages.select("trade_id", *ARRIVAL_ORDER, *field_names),
        ["trade_id"],
        REVISION_ORDER,
    )


def is_open() -> Column:
    """Return a condition that is true for non-cancelled bookings. Requires `event_kind`."""
    return ~F.col("event_kind").eqNullSafe("CANCEL")


def open_bookings(envelopes: DataFrame, field_names: Sequence[str]) -> DataFrame:
    return bookings(envelopes, ["event_kind", *field_names]).filter(is_open())


def current_trades(envelopes: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Return each trade's latest revision across STV and well-formed XML messages, in one scan."""
    field_names = list(dict.fromkeys(["revision", *field_names]))
    deals_df = _with_parsed_deal(trade_messages(envelopes, STV, XML), field_names)
    valid_df = deals_df.filter((F.col("payload_format") == STV) | F.isnotnull("deal"))
    coalesced_cols = {
        name: F.coalesce(name, xml_text)
        for name, xml_text in _xml_texts(field_names).items()
    }
    raw_df = _with_stv_texts(valid_df, field_names).withColumns(coalesced_cols)
    messages = _clean_and_parse_fields(raw_df, field_names).select(
        "trade_id", *ARRIVAL_ORDER, "content_type", *field_names
    )
    return last_per_key(messages, ["trade_id"], REVISION_ORDER)
