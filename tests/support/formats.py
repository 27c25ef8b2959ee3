"""Plain-Python reference parsers for the message formats, used to verify the Spark results."""

import gzip
import re
import zlib
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cached_property
from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError

SOH = "\x01"
TRIM_CHARS = "".join(map(chr, range(33)))
HEADER_TAGS = {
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
    212,
    213,
}
HEADER_TAGS |= {347, 369, *range(142, 146), *range(627, 631)}
TRAILER_TAGS = {10, 89, 93}
INDEXED_TAGS = (35, 49, 52, 60, 75, 600, 609)
XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def trim(text):
    return None if text is None else text.strip(TRIM_CHARS)


def matches(pattern, text):
    return text is not None and re.fullmatch(pattern, text, re.ASCII)


def number(text):
    return Decimal(text) if matches(r"-?\d{1,12}(\.\d{1,6})?", text) else None


def whole(text):
    return int(text) if matches(r"\d{1,9}", text) else None


def construct_or_none(constructor, *parts):
    try:
        return constructor(*map(int, parts))
    except ValueError:
        return None


def compact_date(text):
    match = matches(r"(\d{4})(\d\d)(\d\d)", text)
    return construct_or_none(date, *match.groups()) if match else None


def any_date(text):
    if match := matches(r"(\d{4})-(\d\d)-(\d\d)", text):
        return construct_or_none(date, *match.groups())
    if match := matches(r"(\d\d)/(\d\d)/(\d{4})", text):
        return construct_or_none(date, *match.group(3, 1, 2))
    return compact_date(text)


def fix_time(text):
    match = matches(r"(\d{4})(\d\d)(\d\d)-(\d\d):(\d\d):(\d\d)(?:\.(\d{1,6}))?", text)
    if not match:
        return None
    return construct_or_none(
        datetime, *match.groups()[:6], (match[7] or "").ljust(6, "0")
    )


def offset_time(text):
    pattern = r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)(?:Z|([+-])(\d\d):(\d\d))"
    match = matches(pattern, text)
    local_time = construct_or_none(datetime, *match.groups()[:6]) if match else None
    if local_time is None or not match[7]:
        return local_time
    if int(match[8]) > 23 or int(match[9]) > 59:
        return None
    offset = timedelta(hours=int(match[8]), minutes=int(match[9]))
    return local_time - offset if match[7] == "+" else local_time + offset


def escape(text):
    def escape_char(char):
        if char in "\t\n\r":
            return f"&#{ord(char)};"
        return "\ufffd" if char < " " else XML_ESCAPES.get(char, char)

    return "".join(map(escape_char, text))


def pieces(text, separator):
    """Split `text` on `separator`, dropping trailing empty strings."""
    parts = text.split(separator)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def parse_fix_fields(payload):
    """Return the (tag, value) pairs of a FIX message, or None if its framing is invalid."""
    parts = [part.partition("=") for part in payload.removesuffix(SOH).split(SOH)]
    if not all(equals and matches(r"[1-9]\d{0,8}", tag) for tag, equals, _ in parts):
        return None
    fields = [(int(tag), value) for tag, _, value in parts]
    tags = [tag for tag, _ in fields]
    return fields if tags[:3] == [8, 9, 35] and tags[-1] == 10 else None


def encode_fix_fields(fields):
    return "".join(f"{tag}={value}{SOH}" for tag, value in fields).encode()


def fix_checksum(fields):
    return f"{sum(encode_fix_fields(fields)) % 256:03}"


def get_tag_section(tag):
    return (
        "header" if tag in HEADER_TAGS else "trailer" if tag in TRAILER_TAGS else "body"
    )


def render_fix_xml(fields):
    text = '<?xml version="1.0"?><message>'
    for section in ("header", "body", "trailer"):
        children = [
            f'<field tag="{t}">{escape(v)}</field>'
            for t, v in fields
            if get_tag_section(t) == section
        ]
        text += f"<{section}>{''.join(children)}</{section}>"
    return text + "</message>"


@dataclass
class StvLine:
    kind: str
    key: str
    value: str | None
    full_value: str


class StvMessage:
    """A parsed STV message; `fault` holds the reject reason if parsing failed."""

    def __init__(self, payload):
        self.lines, self.arrays, self.objects = [], {}, {}
        self.fault = self._read(payload)

    def _read(self, payload):
        if payload == "":
            return "stv_bad_line"
        for text in pieces(payload, "\n"):
            if "}" not in text or text.find("}") < text.find("{"):
                return "stv_bad_line"
            key = text[text.find("{") + 1 : text.find("}")]
            full_value = text.partition("=")[2]
            value = full_value.partition("=")[0] if full_value.strip("=") else None
            kind = "array" if "[" in key else "object" if "." in key else "property"
            self.lines.append(StvLine(kind, key, value, full_value))
        for line in self.of_kind("array"):
            self.arrays.setdefault(line.key.partition("[")[0], []).append(
                trim(line.value)
            )
        for line in self.of_kind("object"):
            name, _, member = line.key.partition(".")
            self.objects.setdefault(name, {}).setdefault(member, []).append(
                trim(line.value)
            )
        last_values = [
            values[-1]
            for members in self.objects.values()
            for values in members.values()
        ]
        if None in last_values or any(
            None in values for values in self.arrays.values()
        ):
            return "stv_null_value"
        if not all(
            matches(r"[A-Za-z_][\w.-]*", name) for name in [*self.arrays, *self.objects]
        ):
            return "stv_bad_name"
        return None

    def of_kind(self, kind):
        return [line for line in self.lines if line.kind == kind]

    @cached_property
    def properties(self):
        return {line.key: trim(line.value) or None for line in self.of_kind("property")}

    def xml(self):
        def render_property(name, value):
            return f'<property name="{escape(name)}" value="{escape(trim(value))}"/>'

        parts = [
            render_property(p.key, p.value)
            for p in self.of_kind("property")
            if p.value is not None
        ]
        for name, values in sorted(self.arrays.items()):
            parts += [
                f"<{name}>",
                *(f'<entry value="{escape(v)}"/>' for v in values),
                f"</{name}>",
            ]
        for name, members in sorted(self.objects.items()):
            children = [
                render_property(member, values[-1])
                for member, values in sorted(members.items())
            ]
            parts += [f"<{name}>", *children, f"</{name}>"]
        return f'<?xml version="1.0"?><message><data>{"".join(parts)}</data></message>'


def get_child_elements(node, name):
    return [
        c for c in node.childNodes if c.nodeType == c.ELEMENT_NODE and c.tagName == name
    ]


def parse_xml_root(payload):
    try:
        document = expatbuilder.parseString(payload, namespaces=False)
    except ExpatError:
        return None
    return None if document.doctype else document.documentElement


def inflate(compressed):
    try:
        decompressed = gzip.decompress(compressed)
    except (OSError, EOFError, zlib.error):
        return None
    return decompressed if compressed and len(decompressed) <= 16 << 20 else None


@dataclass
class Message:
    """A delivered message and the values parsed from it."""

    delivery_id: int = 0
    feed: str | None = None
    ingest_ts: datetime | None = None
    guid: str | None = None
    filename: str | None = None
    payload_type: str | None = None
    raw_message: bytes | None = None
    effective_date: str | None = None
    termination_date: str | None = None
    shard: int | None = None
    record: bytes | None = None
    well_formed: bool = True
    may_inflate: bool = True
    verify_checksum: bool = True

    @property
    def arrival(self):
        return self.ingest_ts, self.delivery_id

    @property
    def day(self):
        return self.ingest_ts.date()

    @property
    def compressed(self):
        return self.may_inflate and (self.payload_type or "").startswith("COMP_")

    @cached_property
    def format(self):
        if self.payload_type is None:
            return None
        return {"FIX": "FIX", "TXT": "STV"}.get(trim(self.payload_type)[-3:], "XML")

    @cached_property
    def plain(self):
        if self.compressed and self.raw_message is not None:
            return inflate(self.raw_message)
        return self.raw_message

    @cached_property
    def payload(self):
        return None if self.plain is None else self.plain.decode(errors="replace")

    @cached_property
    def fields(self):
        return parse_fix_fields(self.payload)

    @cached_property
    def stv(self):
        return StvMessage(self.payload)

    @cached_property
    def root(self):
        return parse_xml_root(self.payload)

    @cached_property
    def reason(self):
        if not self.well_formed:
            return "bad_envelope"
        if self.payload_type is None:
            return "missing_type"
        if self.raw_message is None:
            return "missing_payload"
        if self.plain is None:
            return "bad_gzip"
        if self.format == "FIX":
            if self.fields is None:
                return "fix_bad_framing"
            if self.verify_checksum and self.fields[-1][1] != fix_checksum(
                self.fields[:-1]
            ):
                return "fix_bad_checksum"
        return self.stv.fault if self.format == "STV" else None

    @property
    def stream(self):
        return None if self.reason else "FIX" if self.format == "FIX" else "XML_TXT"

    @property
    def content_type(self):
        return {"STV": "RAW", "XML": "XML"}.get(self.format)

    @cached_property
    def xml(self):
        if self.format == "XML":
            return ""
        return render_fix_xml(self.fields) if self.format == "FIX" else self.stv.xml()

    def tag(self, tag_number):
        return next((value for tag, value in self.fields if tag == tag_number), "")

    @property
    def sent(self):
        return fix_time(self.tag(52))

    @property
    def sent_order(self):
        seq_num = whole(self.tag(34))
        return (
            self.sent or datetime.min,
            -1 if seq_num is None else seq_num,
            self.arrival,
        )

    def field(self, name):
        """Return the value of the named STV property or XML child element of a trade."""
        if self.format == "STV":
            return self.stv.properties.get(name)
        for element in get_child_elements(self.root, name):
            text_types = (element.TEXT_NODE, element.CDATA_SECTION_NODE)
            return (
                trim(
                    "".join(
                        n.data for n in element.childNodes if n.nodeType in text_types
                    )
                )
                or None
            )
        return None


def decode_topic_message(seq, shard, ingest_ts, record_value):
    message = Message(
        seq, "topic", ingest_ts, shard=shard, record=record_value, may_inflate=False
    )
    parts = pieces((record_value or b"").decode(errors="replace"), "::::::")
    message.well_formed = len(parts) == 4
    if message.well_formed:
        message.guid, message.filename, message.payload_type = parts[:3]
        message.raw_message = parts[3].encode()
    return message
