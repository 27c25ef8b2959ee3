"""Column expressions for FIX messages, which consist of SOH-terminated `tag=value` fields.

All functions assume a well-framed message, i.e. one that matches `FRAMING_PATTERN`.
"""

from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealtape.functions.arrays import let
from dealtape.functions.text import (
    substring_after,
    escape_controls,
    escape_markup,
    concat_parts,
    replace_each,
)

SOH = "\x01"

# The tags of the FIX 4.4 standard header and trailer. All others belong to the body.
HEADER_TAGS = (
    8,
    9,
    34,
    35,
    43,
    49,
    50,
    52,
    56,
    57,
    90,
    91,
    97,
    115,
    116,
    122,
    128,
    129,
    142,
    143,
    144,
    145,
    212,
    213,
    347,
    369,
    627,
    628,
    629,
    630,
)
TRAILER_TAGS = (10, 89, 93)

# Tags included in tables and search documents: message type, sender, sending time,
# transaction time, trade date, leg symbol and leg security type.
INDEXED_TAGS = (35, 49, 52, 60, 75, 600, 609)
INDEXED_COLUMNS = tuple(f"tag{number}" for number in INDEXED_TAGS)

# Only `tag=value` fields, starting with tags 8, 9, 35 and ending with 10. The last SOH is optional.
FRAMING_PATTERN = (
    r"\A8=[^\x01]*\x019=[^\x01]*\x0135=[^\x01]*\x01"
    r"(?:[1-9][0-9]{0,8}=[^\x01]*\x01)*"
    r"10=[^\x01]*\x01?\z"
)


def tag(message: Column | str, tag_number: int) -> Column:
    """Extract the first value of a tag, or "" if it is absent. Trailer tags always return ""."""
    if tag_number in TRAILER_TAGS:
        return F.lit("")
    field_start = r"\A" if tag_number == 8 else r"\x01"
    return F.regexp_extract(message, rf"{field_start}{tag_number:d}=([^\x01]*)", 1)


def tag_or_null(fragment: Column, tag_number: int) -> Column:
    """Like `tag`, but for a message fragment, returning null if the field is absent."""
    return F.when(fragment.contains(f"{SOH}{tag_number}="), tag(fragment, tag_number))


def fields(message: Column | str) -> Column:
    """Split a message into an ordered array of `tag=value` strings."""
    return F.array_remove(F.split(message, SOH), "")


def field_tag(field: Column | str) -> Column:
    """Return a field's tag as a string."""
    return F.substring_index(field, "=", 1)


def field_value(field: Column | str) -> Column:
    return substring_after(field, "=")


def _has_tag_in(field: Column | str, tag_numbers: tuple[int, ...]) -> Column:
    return field_tag(field).isin([str(number) for number in tag_numbers])


def field_section(field: Column | str) -> Column:
    """Classify a field as `header`, `body` or `trailer`."""
    return (
        F.when(_has_tag_in(field, HEADER_TAGS), "header")
        .when(_has_tag_in(field, TRAILER_TAGS), "trailer")
        .otherwise("body")
    )


def declared_checksum(message: Column | str) -> Column:
    """Return the value of the final CheckSum field (tag 10)."""
    return F.substring_index(F.substring_index(message, f"{SOH}10=", -1), SOH, 1)


def body_length(message: Column | str) -> Column:
    """Compute the expected BodyLength (tag 9): the bytes between tag 9 and the checksum field."""
    prefix_bytes = F.octet_length(F.substring_index(message, SOH, 2)) + len(SOH)
    checksum_bytes = F.octet_length(F.substring_index(message, f"{SOH}10=", -1)) + len(
        "10="
    )
    return F.octet_length(message) - prefix_bytes - checksum_bytes


def _build_xml_document(header: Column, body: Column, trailer: Column) -> Column:
    return concat_parts(
        '<?xml version="1.0"?><message><header>',
        header,
        "</header><body>",
        body,
        "</body><trailer>",
        trailer,
        "</trailer></message>",
    )


def _to_xml_by_field(message: Column) -> Column:
    def build_element(field: Column) -> Column:
        return concat_parts(
            '<field tag="', field_tag(field), '">', field_value(field), "</field>"
        )

    def build_document(all_fields: Column) -> Column:
        def build_section(name: str) -> Column:
            section_fields = F.filter(
                all_fields, lambda field: field_section(field) == name
            )
            return F.concat_ws("", F.transform(section_fields, build_element))

        return _build_xml_document(*map(build_section, ("header", "body", "trailer")))

    return escape_controls(let(fields(escape_markup(message)), build_document))


def _to_xml_by_section(message: Column, header: Column) -> Column:
    def build_elements(section: Column) -> Column:
        inner = replace_each(
            section, {"&": "&amp;", "=": '">', SOH: '</field><field tag="'}
        )
        return concat_parts('<field tag="', inner, "</field>")

    after_header = F.substr(message.cast("binary"), F.octet_length(header) + 2).cast(
        "string"
    )
    body = F.substring_index(after_header, f"{SOH}10=", 1)
    trailer = concat_parts('<field tag="10">', declared_checksum(message), "</field>")
    return _build_xml_document(build_elements(header), build_elements(body), trailer)


def _build_tag_pattern(tag_numbers: tuple[int, ...]) -> str:
    """Build a regex for these tags; those differing only in the last digit share an alternative."""
    by_prefix = groupby(sorted(tag_numbers), lambda number: number // 10)
    return "|".join(
        f"{prefix or ''}[{''.join(str(n % 10) for n in group)}]"
        for prefix, group in by_prefix
    )


def to_xml(message: Column) -> Column:
    """Convert a message to an XML document, preserving field order within each section.

    Nearly all messages have their sections in order and no special characters in values other
    than ampersands. These take a string replacement fast path, which is several times faster than
    converting field by field.
    """
    value_regex = "=[ !#-;?-~]*"
    header_regex = (
        rf"8{value_regex}(?:\x01(?:{_build_tag_pattern(HEADER_TAGS)}){value_regex})*+"
    )
    body_regex = rf"(?:\x01(?!(?:{_build_tag_pattern(HEADER_TAGS + TRAILER_TAGS)})=)\d+{value_regex})++"
    fast_path_regex = rf"\A({header_regex}){body_regex}\x0110{value_regex}\x01?\z"

    def convert(matched_header: Column) -> Column:
        fast_path_xml = _to_xml_by_section(message, matched_header)
        return F.when(matched_header != "", fast_path_xml).otherwise(
            _to_xml_by_field(message)
        )

    return let(F.regexp_extract(message, fast_path_regex, 1), convert)
