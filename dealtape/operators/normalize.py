"""Normalize envelopes into records: decompress, validate, route and convert.

Every step keeps one row per message, requires no shuffle, and supports both batch and streaming.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.functions import fix, payloads, stv
from dealtape.functions.text import has_text
from dealtape.operators.frames import union_all, with_columns_evaluated_once
from dealtape.schemas import FIX, FIX_STREAM, PROVENANCE_COLUMNS, STV, TRADE_STREAM, XML
from dealtape.session import built_once

FIX_RECORD_COLUMNS = ("id", *fix.INDEXED_COLUMNS, "xml_message", "payload")
TRADE_RECORD_COLUMNS = (
    "id",
    "trade_id",
    "source_id",
    "content_type",
    "xml_message",
    "payload",
    "effective_date",
    "termination_date",
)


@dataclass(frozen=True)
class ValidationRules:
    """Options that control how strictly messages are parsed and validated.

    verify_checksum     reject FIX messages with an invalid checksum
    trust_compressed    reject payloads that are flagged as compressed but lack the gzip magic
                        bytes, instead of reading them as uncompressed
    max_inflated_bytes  reject compressed payloads whose decompressed size exceeds this limit
    full_values         keep whole STV values in the XML output, instead of truncating at a `=`
    """

    verify_checksum: bool = True
    trust_compressed: bool = True
    max_inflated_bytes: int = payloads.MAX_INFLATED_BYTES
    full_values: bool = False


STRICT_RULES = ValidationRules()
RELAXED_RULES = ValidationRules(verify_checksum=False, trust_compressed=False)


@built_once
def _payload_format() -> Column:
    return payloads.classify_format(F.col("payload_type"))


@built_once
def _payload_columns() -> dict[str, Column]:
    text = F.coalesce("findings.text", F.col("raw_message").cast("string"))
    return {
        "payload_format": _payload_format(),
        "payload": F.when(F.isnotnull("findings.plain_bytes"), text),
        "plain_bytes": F.col("findings.plain_bytes"),
        "computed_checksum": F.lpad(
            F.col("findings.fix_checksum").cast("string"), 3, "0"
        ),
    }


@built_once
def _reject_reason(rules: ValidationRules) -> Column:
    payload = F.col("payload")
    payload_format = F.col("payload_format")
    checksum = F.col("computed_checksum")
    fix_error = F.when(checksum.isNull(), "fix_bad_framing")
    if rules.verify_checksum:
        fix_error = fix_error.when(
            checksum != fix.declared_checksum(payload), "fix_bad_checksum"
        )
    return (
        F.when(~F.col("well_formed"), "bad_envelope")
        .when(F.isnull("payload_type"), "missing_type")
        .when(F.isnull("raw_message"), "missing_payload")
        .when(F.isnull("plain_bytes"), "bad_gzip")
        .when(payload_format == FIX, fix_error)
        .when(
            ~F.col("findings.ordinary_stv") & (payload_format == STV),
            stv.fault(payload),
        )
    )


@built_once
def _routing_columns() -> dict[str, Column]:
    payload_format = F.col("payload_format")
    return {
        "id": F.col("guid"),
        "stream": payloads.stream_for_format(payload_format),
        "content_type": payloads.content_type_for_format(payload_format),
    }


@built_once
def _record_columns() -> dict[str, Column]:
    is_valid = F.isnull("reason")
    is_fix, is_trade = (
        is_valid & (F.col("stream") == name) for name in (FIX_STREAM, TRADE_STREAM)
    )
    indexed_tags = zip(fix.INDEXED_COLUMNS, fix.INDEXED_TAGS)
    return {
        "stream": F.when(is_valid, F.col("stream")),
        **{
            name: F.when(is_fix, fix.tag("payload", tag_number))
            for name, tag_number in indexed_tags
        },
        "trade_id": F.when(is_trade, F.col("guid")),
        "source_id": F.when(is_trade, F.col("filename")),
        "xml_message": F.when(is_valid, ""),
    }


@built_once
def xml_form(payload_format: str, rules: ValidationRules = STRICT_RULES) -> Column:
    """Convert a valid `payload` of the given format to XML. Returns "" if it is already XML."""
    if payload_format == FIX:
        return fix.to_xml(F.col("payload"))
    if payload_format == STV:
        return stv.to_xml("payload", rules.full_values)
    return F.lit("")


def filter_by_format(envelopes_df: DataFrame, *formats: str) -> DataFrame:
    """Return the envelopes whose declared payload format is one of `formats`."""
    return envelopes_df.filter(_payload_format().isin(*formats))


def decompress_payloads(
    envelopes_df: DataFrame, rules: ValidationRules = STRICT_RULES
) -> DataFrame:
    """Add `payload_format` and the decompressed `payload` text, which is null if unreadable."""
    should_decompress = F.col("compressed")
    if not rules.trust_compressed:
        should_decompress &= F.substring("raw_message", 1, 2).eqNullSafe(
            F.lit(payloads.GZIP_MAGIC)
        )
    inspection = payloads.inspect_payload(
        "raw_message", should_decompress, rules.max_inflated_bytes
    )
    return with_columns_evaluated_once(
        envelopes_df, {"findings": inspection}
    ).withColumns(_payload_columns())


def validate(
    envelopes_df: DataFrame, rules: ValidationRules = STRICT_RULES
) -> DataFrame:
    """Decompress payloads and add `id`, `stream`, `content_type` and the rejection `reason`.

    `reason` is null for valid messages. XML payloads are not validated.
    """
    validated_df = with_columns_evaluated_once(
        decompress_payloads(envelopes_df, rules), {"reason": _reject_reason(rules)}
    )
    return validated_df.withColumns(_routing_columns()).drop("findings")


def accepted(
    envelopes_df: DataFrame, *formats: str, rules: ValidationRules = STRICT_RULES
) -> DataFrame:
    """Return the messages that pass validation. Pass `formats` to skip all other formats."""
    filtered_df = filter_by_format(envelopes_df, *formats) if formats else envelopes_df
    return validate(filtered_df, rules).filter(F.isnull("reason"))


@built_once
def _xml_message(formats: tuple[str, ...], rules: ValidationRules) -> Column:
    xml_message = F.when(F.isnotnull("reason"), None)
    for payload_format in formats:
        matches_format = F.col("payload_format") == payload_format
        xml_message = xml_message.when(matches_format, xml_form(payload_format, rules))
    return xml_message.otherwise(F.col("xml_message"))


def with_xml(
    records_df: DataFrame,
    formats: tuple[str, ...],
    rules: ValidationRules = STRICT_RULES,
) -> DataFrame:
    """Populate `xml_message` for valid records in the given formats."""
    return (
        records_df.withColumn("xml_message", _xml_message(formats, rules))
        if formats
        else records_df
    )


def normalize(
    envelopes_df: DataFrame,
    rules: ValidationRules = STRICT_RULES,
    convert: tuple[str, ...] = (FIX, STV),
) -> DataFrame:
    """Return one record per envelope, with both streams' columns. Rejects have a null `stream`.

    `convert` lists the formats to convert to XML; `xml_message` is "" for the others.
    """
    return with_xml(
        validate(envelopes_df, rules).withColumns(_record_columns()), convert, rules
    )


def route_streams(records_df: DataFrame) -> dict[str, DataFrame]:
    """Split valid records into one DataFrame per stream, selecting that stream's columns."""
    return {
        stream: records_df.filter(F.col("stream") == stream).select(
            *PROVENANCE_COLUMNS, "stream", *columns
        )
        for stream, columns in (
            (FIX_STREAM, FIX_RECORD_COLUMNS),
            (TRADE_STREAM, TRADE_RECORD_COLUMNS),
        )
    }


def merge_streams(stream_dfs: dict[str, DataFrame]) -> DataFrame:
    """Union the streams into one DataFrame, with nulls in the columns that a stream lacks."""
    return union_all(*stream_dfs.values())


def normalize_fix(
    envelopes_df: DataFrame, rules: ValidationRules = STRICT_RULES
) -> DataFrame:
    """Return records for valid FIX messages, with their indexed tags, XML and payload."""
    return route_streams(normalize(filter_by_format(envelopes_df, FIX), rules, (FIX,)))[
        FIX_STREAM
    ]


def normalize_stv(
    envelopes_df: DataFrame, rules: ValidationRules = STRICT_RULES
) -> DataFrame:
    """Return trade records for valid STV messages, including their XML conversion."""
    return route_streams(normalize(filter_by_format(envelopes_df, STV), rules, (STV,)))[
        TRADE_STREAM
    ]


def normalize_xml(
    envelopes_df: DataFrame, rules: ValidationRules = STRICT_RULES
) -> DataFrame:
    """Return trade records for XML messages, passing the payload through unparsed."""
    return route_streams(normalize(filter_by_format(envelopes_df, XML), rules, ()))[
        TRADE_STREAM
    ]


@built_once
def outbound_payload() -> Column:
    """Return the content to republish: `xml_message`, or `payload` if that is null or blank."""
    return F.when(has_text("xml_message"), F.col("xml_message")).otherwise(
        F.col("payload")
    )
