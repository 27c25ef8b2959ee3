"""Column expressions for parsing STV messages, which consist of `{key}=value` lines.

A key containing `[` is an entry of the array named before the bracket. Otherwise, a key containing
a dot is a member of the object named before the first dot. Any other key is a property. Except for
`fault`, all functions in this module expect a valid message.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealtape.functions.arrays import group_sorted, last, let
from dealtape.functions.text import (
    MARKUP_ESCAPES,
    substring_after,
    empty_to_null,
    escape_controls,
    escape_markup,
    concat_parts,
    replace_each,
    trim,
)

PROPERTY = "property"
ARRAY = "array"
OBJECT = "object"

# Fast-path check: matches nearly all messages, but never an invalid one.
_PROPERTY_LINE = r"\{[^}\[.\n]*\}[^\n]*"
_GROUP_LINE = r"\{[A-Za-z_]\w*(?:\[[^}=\n]*|\.[^}=\[\n]*)\}=[^=\n][^\n]*"
_SIMPLE_LINE = f"(?:{_PROPERTY_LINE}|{_GROUP_LINE})"
SIMPLE_MESSAGE_PATTERN = rf"\A{_SIMPLE_LINE}(?:\n{_SIMPLE_LINE})*\n*\z"

# Full validation rules for messages that miss the fast path. Each is tried at every line start.
_KEY_PREFIX = r"(?:[^{\n]*\{)?+"
_NO_VALUE = r"(?=[^=\n]*+=*+$)"
_MALFORMED_LINE_PATTERNS = (
    r"\n[^\n]",  # empty line followed by another line
    r"[^}\n]++$",  # missing closing brace
    r"[^{}\n]*+\}.*\{",  # closing brace before the opening brace
)
_EMPTY_ENTRY = _NO_VALUE + _KEY_PREFIX + r"[^}\[]*+\["
_EMPTY_MEMBER = _NO_VALUE + _KEY_PREFIX + r"[^}.]*+\."
_INVALID_NAME_PATTERNS = (
    _KEY_PREFIX + r"(?=[^}\[]*+\[)(?![A-Za-z_][A-Za-z0-9_.-]*+\[)",  # array name
    _KEY_PREFIX
    + r"(?=[^}\[.]*+\.[^}\[]*+\})(?![A-Za-z_][A-Za-z0-9_-]*+\.)",  # object name
)


def fault(message: Column) -> Column:
    """Return the error code for a message that can't be converted, or null if it is valid."""

    def any_line_matches(*patterns: str) -> Column:
        return message.rlike(f"(?md)^(?:{'|'.join(patterns)})")

    members = group_entries_by_key(parse_entries(message), OBJECT)
    has_null_member = F.exists(
        members, lambda assignments: ~has_value(last(assignments)["line"])
    )
    return (
        F.when(
            (message == "") | any_line_matches(*_MALFORMED_LINE_PATTERNS),
            "stv_bad_line",
        )
        .when(
            any_line_matches(_EMPTY_ENTRY)
            | (any_line_matches(_EMPTY_MEMBER) & has_null_member),
            "stv_null_value",
        )
        .when(any_line_matches(*_INVALID_NAME_PATTERNS), "stv_bad_name")
    )


def lines(message: Column | str) -> Column:
    """Split the message into non-empty lines. Only LF ends a line, so a CR stays in the value."""
    return F.array_remove(F.split(message, "\n"), "")


def key(line: Column | str) -> Column:
    """Extract the text between the first `{` (or the line start, if absent) and the first `}`."""
    return F.substr(F.substring_index(line, "}", 1), F.instr(line, "{") + 1)


def has_value(line: Column) -> Column:
    """Check whether the line contains a `=` followed by a character other than `=`."""
    equals = F.lit("=")
    return (
        F.when(F.endswith(line, equals), F.rtrim(line, equals))
        .otherwise(line)
        .contains("=")
    )


def _value_token(line: Column | str) -> Column:
    return F.substring_index(F.substring_index(line, "=", 2), "=", -1)


def value(line: Column) -> Column:
    """Extract the untrimmed text between the first `=` and the second `=` or the line end."""
    return F.when(has_value(line), _value_token(line))


def full_value(line: Column) -> Column:
    """Extract the value like `value`, without truncating at a second `=`."""
    return F.when(has_value(line), substring_after(line, "="))


def kind(key: Column) -> Column:
    """Classify a key as `array`, `object` or `property`."""
    return (
        F.when(key.contains("["), ARRAY)
        .when(key.contains("."), OBJECT)
        .otherwise(PROPERTY)
    )


def is_property(key: Column) -> Column:
    return ~(key.contains("[") | key.contains("."))


def array_name(key: Column | str) -> Column:
    """Strip the array index from a key. Keys without an index are returned unchanged."""
    return F.substring_index(key, "[", 1)


def parse_entries(message: Column | str) -> Column:
    """Parse the message into an array of (key, line) structs, in line order."""
    return F.transform(
        lines(message),
        lambda line: F.struct(key(line).alias("key"), line.alias("line")),
    )


def _filter_by_kind(entries: Column | str, key_kind: str) -> Column:
    return F.filter(entries, lambda entry: kind(entry["key"]) == key_kind)


def arrays(entries: Column | str) -> Column:
    """Group array entries into lists of (name, at, line), sorted by name, each in line order."""

    def to_struct(entry: Column, index: Column) -> Column:
        name = array_name(entry["key"])
        return F.struct(
            name.alias("name"), index.alias("at"), entry["line"].alias("line")
        )

    return group_sorted(F.transform(_filter_by_kind(entries, ARRAY), to_struct), "name")


def group_entries_by_key(entries: Column | str, key_kind: str) -> Column:
    """Group entries of `key_kind` by key into lists of (key, at, line), each in line order."""

    def to_struct(entry: Column, index: Column) -> Column:
        return F.struct(
            entry["key"].alias("key"), index.alias("at"), entry["line"].alias("line")
        )

    return group_sorted(
        F.transform(_filter_by_kind(entries, key_kind), to_struct), "key"
    )


def property_value(line: Column) -> Column:
    """Return the line's trimmed value, or null if it is missing or blank."""
    return empty_to_null(trim(value(line)))


def property_map(message: Column | str) -> Column:
    """Map each property name to the `property_value` of its last occurrence."""
    last_entries = F.transform(
        group_entries_by_key(parse_entries(message), PROPERTY),
        lambda group: last(group),
    )
    return F.map_from_entries(
        F.transform(
            last_entries,
            lambda entry: F.struct(entry["key"], property_value(entry["line"])),
        )
    )


def _render_and_concat(items: Column, render) -> Column:
    return F.concat_ws("", F.transform(items, render))


def to_xml(message: Column | str, full_values: bool = False) -> Column:
    """Convert the message to XML: properties in line order, then arrays, then objects.

    Arrays, objects and members are sorted by name, so the output is deterministic. Markup is
    escaped once for the whole message, which is safe because escaping affects neither key and
    value boundaries nor how keys are classified.
    """
    unescapes = {escape: char for char, escape in reversed(MARKUP_ESCAPES.items())}

    def attribute_value(line: Column) -> Column:
        return trim(substring_after(line, "=") if full_values else _value_token(line))

    def property_element(name: Column, line: Column) -> Column:
        return concat_parts(
            '<property name="', name, '" value="', attribute_value(line), '"/>'
        )

    def render_property(entry: Column) -> Column:
        should_render = is_property(entry["key"]) & has_value(entry["line"])
        return F.when(should_render, property_element(entry["key"], entry["line"]))

    def render_entry(item: Column) -> Column:
        return concat_parts('<entry value="', attribute_value(item["line"]), '"/>')

    def to_member_struct(assignments: Column) -> Column:
        last_entry = last(assignments)
        member = substring_after(last_entry["key"], ".")
        return F.struct(
            F.substring_index(last_entry["key"], ".", 1).alias("name"),
            replace_each(member, unescapes).alias("member"),
            property_element(member, last_entry["line"]).alias("element"),
        )

    def named_element(items: Column, render) -> Column:
        name = F.get(items, 0)["name"]
        return concat_parts(
            "<", name, ">", _render_and_concat(items, render), "</", name, ">"
        )

    def render_groups(entries: Column) -> Column:
        objects = group_sorted(
            F.transform(group_entries_by_key(entries, OBJECT), to_member_struct), "name"
        )
        return F.concat(
            _render_and_concat(
                arrays(entries), lambda items: named_element(items, render_entry)
            ),
            _render_and_concat(
                objects,
                lambda members: named_element(
                    members, lambda member: member["element"]
                ),
            ),
        )

    def render_document(entries: Column) -> Column:
        return concat_parts(
            '<?xml version="1.0"?><message><data>',
            _render_and_concat(entries, render_property),
            let(
                F.filter(entries, lambda entry: ~is_property(entry["key"])),
                render_groups,
            ),
            "</data></message>",
        )

    is_printable = F.regexp_like(message, F.lit(r"\A(?:[ -~]*\n)*+[ -~]*\z"))
    return let(
        let(parse_entries(escape_markup(message)), render_document),
        lambda text: F.when(is_printable, text).otherwise(escape_controls(text)),
    )
