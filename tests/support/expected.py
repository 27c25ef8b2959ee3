"""Brute-force reference implementations of the jobs: `LandedTables` in, row tuples out."""

import base64
import binascii
import hashlib
import json
import re
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import cached_property
from itertools import accumulate, combinations, groupby, pairwise, takewhile
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.support import formats as f
from tests.support.formats import Message, fix_time, number, offset_time, trim, whole
from tests.support.searches import build_matcher

MICROSECOND = timedelta(microseconds=1)
HALF_HOUR = timedelta(minutes=30)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def present(values):
    return [value for value in values if value is not None]


def span(values):
    values = present(values)
    return min(values, default=None), max(values, default=None)


class LandedTables:
    """In-memory view of a folder of landed tables. Queue messages are sorted by arrival."""

    def __init__(self, folder):
        self.folder = str(folder)

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def queue(self):
        messages = (Message(**row) for row in self.table("queue_messages"))
        return sorted(messages, key=lambda m: m.arrival)

    @cached_property
    def topic(self):
        return [f.decode_topic_message(**row) for row in self.table("topic_records")]

    @cached_property
    def accepted(self):
        return [m for m in self.queue if not m.reason]

    @cached_property
    def accepted_topic(self):
        return [m for m in self.topic if not m.reason]

    @cached_property
    def routes(self):
        return {row["feed"]: row for row in self.table("feed_routes")}

    def output_queue(self, feed):
        return self.routes.get(feed, {}).get("output_queue")

    def of(self, *formats):
        return [m for m in self.accepted if m.format in formats]

    def fix(self, *msg_types):
        return [m for m in self.of("FIX") if not msg_types or m.tag(35) in msg_types]

    def first_per(self, tag, *msg_types):
        groups = group_by(self.fix(*msg_types), lambda m: m.tag(tag))
        return {key: group[0] for key, group in groups.items() if key}

    def trades(self, *formats):
        return group_by(
            (m for m in self.of(*formats) if m.guid is not None), lambda m: m.guid
        )

    @cached_property
    def fills(self):
        return [m for m in self.first_per(17, "8").values() if m.tag(150) == "F"]

    @cached_property
    def bookings(self):
        return {
            guid: max(group, key=revision_order)
            for guid, group in self.trades("STV").items()
        }

    @cached_property
    def open_bookings(self):
        return [m for m in self.bookings.values() if m.field("EventKind") != "CANCEL"]


def revision_order(m):
    revision = whole(m.field("Revision"))
    return -1 if revision is None else revision, m.arrival


def tags(m):
    return [m.tag(tag) if m.format == "FIX" else None for tag in f.INDEXED_TAGS]


def null_if_fix(m, *values):
    return [None if m.format == "FIX" else value for value in values]


def document(m):
    if m.format == "FIX":
        return {"id": m.guid, **{f"tag{tag}": m.tag(tag) for tag in f.INDEXED_TAGS}}
    return {
        "tradeId": m.guid,
        "sourceId": m.filename,
        "contentType": m.content_type,
        "id": m.guid,
        "effectiveDate": m.effective_date,
        "terminationDate": m.termination_date,
    }


# Ingestion


def ingest_queue_stream(data):
    for m in data.accepted:
        trade_fields = null_if_fix(m, m.filename, m.content_type, m.guid)
        yield m.delivery_id, m.feed, m.stream, m.guid, *tags(m), *trade_fields


def ingest_topic_stream(data):
    for m in data.accepted_topic:
        trade_fields = null_if_fix(m, m.guid, m.filename, m.content_type)
        yield m.shard, m.delivery_id, m.stream, m.guid, *tags(
            m
        ), *trade_fields, m.xml, m.payload


def format_table_line(m):
    fields = tags(m) if m.format == "FIX" else [m.filename, m.content_type, m.guid]
    return ",".join("null" if value is None else value for value in [m.guid, *fields])


def ingest_text_tables_inline_raw(data):
    for m in data.accepted:
        raw = "".join(char for char in m.payload if char not in ",\r\n")
        folder = "HIVE_FIX" if m.format == "FIX" else "HIVE_XMLTXT"
        yield m.delivery_id, folder, f"{format_table_line(m)},{raw}"


def ingest_with_stage_switches(data):
    run_configs = {
        "defaults": (1, {"rejects", "tables", "index", "republish"}),
        "store_only": (6, {"rejects", "tables", "archive"}),
        "drain": (3, set()),
    }
    for run_name, (num_paths, enabled_stages) in run_configs.items():
        feeds = {
            feed for feed, route in data.routes.items() if route["path_no"] <= num_paths
        }
        consumed = [m for m in data.queue if m.feed in feeds]
        yield run_name, "source", len(consumed)
        for stage in ("rejects", "tables", "archive", "index", "republish"):
            stage_messages = [
                m for m in consumed if bool(m.reason) == (stage == "rejects")
            ]
            yield run_name, stage, len(stage_messages) if stage in enabled_stages else 0


def resume_ingest_after_stop(data):
    for m in data.queue:
        for sink in ["rejects"] if m.reason else ["tables", "index", "republish"]:
            yield sink, m.delivery_id, m.guid, m.reason


def backfill_all_feeds(data):
    messages = data.accepted + data.accepted_topic
    for key, group in group_by(messages, lambda m: (m.feed, m.day, m.stream)).items():
        yield *key, *[len(group)] * 4, len(set(present(m.guid for m in group)))


def archive_messages(data):
    for m in data.accepted:
        content = (m.xml if m.format == "STV" else "") + m.payload
        yield m.delivery_id, m.feed, m.ingest_ts, m.stream, m.guid, content


def archive_versions(data):
    groups = group_by(
        data.accepted, lambda m: (m.stream, "null" if m.guid is None else m.guid)
    )
    for (stream, name), group in groups.items():
        for i, m in enumerate(group):
            versioned_name = f"{name}({i - 1})" if i else name
            yield m.delivery_id, stream, name, i + 1, len(group), versioned_name


def republish_queue(data):
    for m in data.accepted:
        yield m.delivery_id, m.feed, data.output_queue(m.feed), m.xml or m.payload


def republish_topic(data):
    for m in data.accepted_topic:
        yield m.shard, m.delivery_id, "deals.outbound", None, m.xml or m.payload


def custom_encoder(data):
    for m in data.of("STV", "XML"):
        yield m.delivery_id, data.output_queue(m.feed), m.payload
    for m in data.fix():
        if m.tag(35) not in ("0", "A", "5"):
            destination = (
                "executions" if m.tag(35) == "8" else data.output_queue(m.feed)
            )
            yield m.delivery_id, destination, m.payload.replace(f.SOH, "|")


def index_documents(data):
    for m in data.accepted:
        doc_json = json.dumps(document(m), ensure_ascii=False, separators=(",", ":"))
        yield m.delivery_id, m.stream.lower(), "search", doc_json


def exported_message(line):
    names = (
        "guid",
        "filename",
        "type",
        "raw_message",
        "effective_date",
        "termination_date",
    )
    try:
        record = json.loads(line, parse_constant=int)
        values = [record.get(name) for name in names]
        if not all(isinstance(value, str) for value in present(values)):
            return Message(well_formed=False)
        if values[3] is not None:
            values[3] = base64.b64decode(values[3], validate=True)
    except (ValueError, AttributeError, binascii.Error):
        return Message(well_formed=False)
    return Message(0, None, None, *values)


def ingest_landed_json(data):
    for row in data.table("landed_lines"):
        m = exported_message(row["line_text"])
        metadata = m.guid, m.filename, m.effective_date, m.termination_date
        payload = None if m.reason else m.payload
        yield row["line_id"], row["feed"], *metadata, m.stream, payload, m.reason


def map_message(entries):
    entries_by_name = {entry["entry_name"]: entry for entry in present(entries or [])}
    names = (
        "guid",
        "filename",
        "type",
        "raw_message",
        "effective_date",
        "termination_date",
    )
    values = [entries_by_name.get(name, {}).get("text_value") for name in names]
    if (values[2] or "").startswith("COMP_"):
        values[3] = entries_by_name.get("raw_message", {}).get("bytes_value")
    elif values[3] is not None:
        values[3] = values[3].encode()
    return Message(0, None, None, *values)


def text_message(body):
    raw = None if body is None else body.encode()
    guid = None if raw is None else hashlib.sha256(raw).hexdigest()
    return Message(0, None, None, guid, None, "XML", raw)


def ingest_mixed_envelopes(data):
    sources = {
        "map": ("map_messages", map_message),
        "text": ("text_messages", text_message),
        "json": ("landed_lines", exported_message),
    }
    for source, (table, decode) in sources.items():
        for message_id, feed, *_, envelope in (
            row.values() for row in data.table(table)
        ):
            m = decode(envelope)
            if m.reason:
                yield source, message_id, feed, m.guid, m.reason, None, 0, None, None, None, None
                continue
            content = (m.xml if m.format == "STV" else "") + m.payload
            doc_json = json.dumps(
                document(m), ensure_ascii=False, separators=(",", ":")
            )
            outbound = "deals.outbound", m.xml or m.payload
            yield source, message_id, feed, m.guid, None, m.stream, 1, content, doc_json, *outbound


def build_service_status(messages, new_messages):
    """Yield per-feed status for a run that consumed `new_messages` out of all landed `messages`."""
    alerts = Counter(
        row[0] for row in stream_reject_rate_alerts(SimpleNamespace(queue=messages))
    )
    for feed, group in group_by(messages, lambda m: m.feed).items():
        minute_counts = Counter(
            m.ingest_ts.replace(second=0, microsecond=0) for m in group
        )
        consumed = sum(m.feed == feed for m in new_messages)
        accepted = sum(not m.reason for m in group)
        metrics = len(minute_counts), max(minute_counts.values()), alerts[feed]
        yield feed, consumed, accepted, accepted, len(group) - accepted, *metrics


def run_standing_service(data):
    return build_service_status(data.queue, data.queue)


def quarantine_rejects(data):
    for m in data.queue + data.topic:
        if m.reason:
            original = m.raw_message if m.shard is None else m.record
            delivery = m.feed, m.shard, m.delivery_id, m.ingest_ts
            yield *delivery, m.guid, m.payload_type, m.reason, original


def replay_quarantine(data):
    for m in data.queue:
        if m.reason:
            has_gzip_magic = (m.raw_message or b"").startswith(b"\x1f\x8b")
            retried = replace(m, verify_checksum=False, may_inflate=has_gzip_magic)
            yield m.delivery_id, m.guid, m.reason, retried.reason, not retried.reason, retried.stream


# Individual pipeline stages


def route_streams(data):
    for m in data.queue + data.topic:
        yield m.feed, m.shard, m.delivery_id, m.guid, m.compressed, m.format, m.stream, m.reason


def origin(m):
    return m.feed, m.delivery_id, m.ingest_ts


def normalize_fix(data):
    return [(*origin(m), m.guid, *tags(m), m.xml, m.payload) for m in data.fix()]


def trade_record(m):
    metadata = m.guid, m.guid, m.filename, m.content_type
    return *origin(m), *metadata, m.xml, m.payload, m.effective_date, m.termination_date


def normalize_stv(data):
    return map(trade_record, data.of("STV"))


def normalize_xml(data):
    return map(trade_record, data.of("XML"))


def fix_documents(data):
    return [(*origin(m), *document(m).values()) for m in data.fix()]


def trade_documents(data):
    return [(*origin(m), *document(m).values()) for m in data.of("STV", "XML")]


def write_fix_table(data):
    return [(line,) for m in data.fix() for line in format_table_line(m).split("\n")]


def write_trade_table(data):
    return [
        (line,)
        for m in data.of("STV", "XML")
        for line in format_table_line(m).split("\n")
    ]


def register_tables(data):
    for m in data.fix():
        time_fields = m.sent, fix_time(m.tag(60)), f.compact_date(m.tag(75))
        yield m.delivery_id, m.stream, m.guid, m.tag(49), *time_fields
    for m in data.of("STV", "XML"):
        yield m.delivery_id, m.stream, m.guid, m.filename, None, None, None


# Message decoding and parsing


def decode_delimited_envelope(data):
    for m in data.topic:
        yield m.shard, m.delivery_id, m.well_formed, m.guid, m.filename, m.payload_type, m.payload


def custom_decoder(data):
    for row in data.table("text_messages"):
        body = (row["body_text"] or "").lstrip(f.TRIM_CHARS)
        prefixes = {"8=FIX": "FIX", "{": "TXT", "<": "XML"}
        kind = next(
            (kind for prefix, kind in prefixes.items() if body.startswith(prefix)), None
        )
        m = Message(payload_type=kind, raw_message=body.encode())
        tag35 = m.tag(35) if m.stream == "FIX" else None
        guid = f"{row['feed']}-{row['message_id']}"
        yield row["message_id"], guid, kind, m.stream, tag35, m.reason


def decompress_payloads(data):
    for m in data.queue:
        sizes = [
            None if value is None else len(value) for value in (m.raw_message, m.plain)
        ]
        yield m.delivery_id, m.compressed, m.format, m.payload, *sizes


def fix_fields(data):
    for m in data.fix():
        for pos, (tag, value) in enumerate(m.fields, 1):
            yield m.delivery_id, m.guid, pos, f.get_tag_section(tag), tag, value


def fix_tags(data):
    for m in data.fix():
        yield m.delivery_id, m.guid, *map(m.tag, (8, 1, 11, 34, 55, 56, 58, 448)), ""


def fix_validate(data):
    for m in data.queue:
        if m.format != "FIX" or m.payload is None:
            continue
        if m.fields is None:
            yield m.delivery_id, False, None, None, None, None, False, False
            continue
        checksums = m.fields[-1][1], f.fix_checksum(m.fields[:-1])
        lengths = whole(m.fields[1][1]), len(f.encode_fix_fields(m.fields[2:-1]))
        yield m.delivery_id, True, *checksums, *lengths, lengths[0] == lengths[
            1
        ], checksums[0] == checksums[1]


def fix_to_xml(data):
    return [(m.delivery_id, m.guid, m.xml) for m in data.fix()]


def fix_legs(data):
    for m in data.fix():
        legs = []
        for tag, value in m.fields:
            if tag == 600:
                legs.append({})
            if legs:
                legs[-1].setdefault(tag, value)
        for leg_no, leg in enumerate(legs, 1):
            text_fields = map(leg.get, (600, 609, 624, 556))
            amounts = number(leg.get(685)), number(leg.get(566))
            yield m.delivery_id, leg_no, *text_fields, *amounts, whole(
                m.tag(555)
            ) == len(legs)


def fix_parties(data):
    for m in data.fix():
        party_offsets = [i for i, (tag, _) in enumerate(m.fields) if tag == 448]
        for party_no, start in enumerate(party_offsets, 1):
            rest = m.fields[start + 1 :]
            party_fields = list(
                takewhile(lambda field: field[0] in (447, 452, 802, 523, 803), rest)
            )
            party = m.fields[start][1], next(
                (value for tag, value in party_fields if tag == 452), None
            )
            sub_ids = [
                (value, rest[i + 1][1] if rest[i + 1][0] == 803 else None)
                for i, (tag, value) in enumerate(party_fields)
                if tag == 523
            ]
            for sub_no, sub_id in list(enumerate(sub_ids, 1)) or [(0, (None, None))]:
                yield m.delivery_id, party_no, sub_no, *party, *sub_id


def stv_entries(data):
    for m in data.of("STV"):
        for pos, line in enumerate(m.stv.lines, 1):
            yield m.delivery_id, m.guid, pos, line.kind, line.key, line.value


def stv_properties(data):
    for m in data.of("STV"):
        non_null_lines = [
            line for line in m.stv.of_kind("property") if line.value is not None
        ]
        for pos, line in enumerate(non_null_lines, 1):
            yield m.delivery_id, pos, line.key, trim(line.value), trim(line.full_value)


def stv_arrays(data):
    for m in data.of("STV"):
        for name, values in m.stv.arrays.items():
            for pos, value in enumerate(values, 1):
                yield m.delivery_id, name, pos, value, len(values)


def stv_objects(data):
    for m in data.of("STV"):
        for name, members in m.stv.objects.items():
            for member, values in members.items():
                yield m.delivery_id, name, member, values[-1], len(values)


def stv_to_xml(data):
    return [(m.delivery_id, m.guid, m.xml) for m in data.of("STV")]


def get_notional_and_execution_time(m):
    return number(m.field("Notional")), offset_time(m.field("ExecutedAt"))


def xml_trade_fields(data):
    for m in data.of("XML"):
        if m.root is None:
            yield m.delivery_id, m.guid, False, *[None] * 8
            continue
        text_fields = map(m.field, ("Product", "Party", "PartyLabel", "Ccy"))
        leg_count = sum(
            len(f.get_child_elements(group, "Leg"))
            for group in f.get_child_elements(m.root, "Legs")
        )
        yield m.delivery_id, m.guid, True, whole(
            m.field("Revision")
        ), *text_fields, *get_notional_and_execution_time(m), leg_count


# Search


def activity_counts(data):
    messages = [m for m in data.accepted_topic if m.format == "FIX"]
    for key, group in group_by(
        messages, lambda m: (m.tag(49), m.tag(35), m.tag(75))
    ).items():
        yield *key, len(group), len({m.guid for m in group}), *span(
            m.sent for m in group
        )


def dashboard_top_terms(data):
    counts = defaultdict(Counter)
    for m in data.accepted:
        for name in ("tag35", "tag49", "tag600", "tag609", "sourceId", "contentType"):
            if term := document(m).get(name):
                counts[m.day, name][term] += 1
    for key, terms in counts.items():
        for rank, term in enumerate(
            sorted(terms, key=lambda t: (-terms[t], t))[:10], 1
        ):
            yield *key, rank, term, terms[term], terms[term] / terms.total()


def matches_condition(index, doc, condition):
    value = (
        doc.get(condition["field_name"]) if index == condition["index_name"] else None
    )
    kind = condition["match_kind"]
    term = condition["term"]
    upper = condition["upper_term"]
    if value is None:
        return False
    if kind == "range":
        return (term is None or term <= value) and (upper is None or value <= upper)
    if term is None:
        return False
    return (kind == "exact" and value == term) or (
        kind == "prefix" and value.startswith(term)
    )


def find_search_matches(data):
    documents = [(m, m.stream.lower(), document(m)) for m in data.accepted]
    searches = group_by(data.table("saved_searches"), lambda row: row["search_id"])
    return {
        search_id: [
            m
            for m, *indexed_doc in documents
            if all(matches_condition(*indexed_doc, c) for c in conditions)
        ]
        for search_id, conditions in searches.items()
    }


def search_documents(data):
    for search_id, matches in find_search_matches(data).items():
        for rank, m in enumerate(reversed(matches[-20:]), 1):
            yield search_id, rank, m.delivery_id, m.guid, len(matches)


def search_then_fetch(data):
    for search_id, matches in find_search_matches(data).items():
        hits = {m.delivery_id for m in matches[-20:]}
        doc_keys = {(m.stream, m.guid) for m in matches[-20:] if m.guid is not None}
        for m in data.accepted:
            if (m.stream, m.guid) in doc_keys:
                yield search_id, m.delivery_id, m.stream, m.guid, m.delivery_id in hits, m.payload


# Feed quality and profiling


def stored_bytes(messages):
    return sum(len(m.raw_message or b"") for m in messages)


def feed_quality_daily(data):
    for day_key, day_messages in group_by(
        data.queue, lambda m: (m.feed, m.day)
    ).items():
        outcomes = group_by(
            day_messages, lambda m: (m.format or "unknown", m.reason or "accepted")
        )
        for key, group in outcomes.items():
            counts = (
                len(group),
                sum(m.compressed for m in group),
                sum(not m.guid for m in group),
            )
            yield *day_key, *key, *counts, stored_bytes(group), len(group) / len(
                day_messages
            )


def repeated_id_report(data):
    for key, group in group_by(data.accepted, lambda m: (m.stream, m.guid)).items():
        if key[1] is not None and len(group) > 1:
            payload_count = len({m.payload for m in group})
            feed_count = len({m.feed for m in group})
            kind = (
                "resent"
                if payload_count == 1
                else "changed" if payload_count == len(group) else "mixed"
            )
            yield *key, len(group), payload_count, feed_count, *span(
                m.ingest_ts for m in group
            ), kind


def reconcile_transports(data):
    messages = [m for m in data.accepted + data.accepted_topic if m.guid]
    for key, group in group_by(messages, lambda m: (m.stream, m.guid)).items():
        queue = [m for m in group if m.shard is None]
        topic = list(
            {(m.shard, m.delivery_id): m for m in group if m.shard is not None}.values()
        )
        if not queue or not topic:
            yield *key, len(queue), len(topic), (
                "queue_only" if queue else "topic_only"
            ), None
            continue
        payloads_match = {m.payload for m in queue} == {m.payload for m in topic}
        lag = min(m.ingest_ts for m in topic) - min(m.ingest_ts for m in queue)
        yield *key, len(queue), len(topic), (
            "same" if payloads_match else "different"
        ), lag // MICROSECOND


def source_file_manifest(data):
    for filename, group in group_by(data.queue, lambda m: m.filename).items():
        times = [m.ingest_ts for m in sorted(group, key=lambda m: m.delivery_id)]
        late_count = sum(
            ts < max_ts for ts, max_ts in zip(times, accumulate(times, max))
        )
        id_count = len(set(present(m.guid for m in group)))
        yield filename, len(group), sum(bool(m.reason) for m in group), id_count, *span(
            times
        ), late_count


def fix_tag_profile(data):
    for msg_type, messages in group_by(data.fix(), lambda m: m.tag(35)).items():
        fields = [
            (tag, m.delivery_id, value) for m in messages for tag, value in m.fields
        ]
        for tag, occurrences in group_by(fields, lambda field: field[0]).items():
            per_message = Counter(field[1] for field in occurrences)
            values = {field[2] for field in occurrences}
            counts = (
                len(per_message),
                len(per_message) / len(messages),
                len(occurrences),
                max(per_message.values()),
            )
            yield msg_type, tag, *counts, len(values), max(map(len, values))


def stv_key_profile(data):
    groups = defaultdict(list)
    for m in data.of("STV"):
        for line in m.stv.lines:
            key = m.field("Origin") or "", line.kind, line.key.partition("[")[0]
            groups[key].append((m, trim(line.value)))
    for key, occurrences in groups.items():
        values = [value for _, value in occurrences]
        parseable_counts = len(present(map(number, values))), len(
            present(map(f.any_date, values))
        )
        counts = (
            len({m.delivery_id for m, _ in occurrences}),
            len(occurrences),
            sum(map(bool, values)),
        )
        yield *key, *counts, *parseable_counts, *span(m.day for m, _ in occurrences)


def refresh_trade_date_summary(data):
    groups = group_by(data.fix(), lambda m: (f.compact_date(m.tag(75)), m.tag(609)))
    for key, group in groups.items():
        if key[0]:
            load_ids = [
                1 + (m.day >= date(2024, 2, 28)) + (m.day >= date(2024, 3, 7))
                for m in group
            ]
            yield *key, len(group), len({m.tag(49) for m in group} - {""}), *span(
                load_ids
            )


# Orders, quotes and fills


def fix_sequence_gaps(data):
    valid = [
        m for m in data.fix() if m.tag(49) and m.tag(56) and m.sent and whole(m.tag(34))
    ]
    for key, group in group_by(
        valid, lambda m: (m.tag(49), m.tag(56), m.sent.date())
    ).items():
        for prev_seq, next_seq in pairwise(
            sorted({0, *(whole(m.tag(34)) for m in group)})
        ):
            if next_seq > prev_seq + 1:
                yield *key, prev_seq + 1, next_seq - 1, next_seq - prev_seq - 1


def quantity(m):
    return number(m.tag(32))


def price(m):
    return number(m.tag(31))


def get_execution_time(m):
    return fix_time(m.tag(60))


def is_priced(m):
    return (quantity(m) or 0) > 0 and price(m) is not None


def compute_volume_and_vwap(fills):
    volume = sum(map(quantity, fills))
    return volume, (
        float(sum(quantity(m) * price(m) for m in fills) / volume) if fills else None
    )


def order_lifecycle(data):
    for order_id, reports in group_by(
        data.first_per(17, "8").values(), lambda m: m.tag(37)
    ).items():
        if order_id:
            latest = max(reports, key=lambda m: m.sent_order)
            fills = [m for m in reports if m.tag(150) == "F" and is_priced(m)]
            counts = len(reports), sum(m.tag(150) == "5" for m in reports), len(fills)
            sent_range = span(m.sent for m in reports)
            yield order_id, latest.tag(55), latest.tag(
                39
            ), *sent_range, *counts, *compute_volume_and_vwap(fills)


def walk_ancestors(start, parents):
    """Return the distinct nodes from `start` up through its ancestors, and whether a cycle was hit."""
    path = {}
    while start in parents and start not in path:
        path[start] = True
        start = parents[start]
    return list(path), start in path


def order_chain_roots(data):
    requests = data.first_per(11, "D", "G", "F")
    parents = {
        key: None if m.tag(35) == "D" else m.tag(41) for key, m in requests.items()
    }
    for key, m in requests.items():
        path, has_cycle = walk_ancestors(key, parents)
        if has_cycle:
            yield key, m.tag(35), None, None, "loop"
        else:
            status = "complete" if requests[path[-1]].tag(35) == "D" else "broken"
            yield key, m.tag(35), path[-1], len(path) - 1, status


def quote_request_outcomes(data):
    quotes_by_request = group_by(
        (m for m in data.fix("S") if m.tag(117)), lambda m: m.tag(131)
    )
    responses_by_quote = group_by(data.fix("AJ"), lambda m: m.tag(117))
    for key, m in data.first_per(131, "R").items():
        quote_ids = {quote.tag(117) for quote in quotes_by_request.get(key, [])}
        first_quote_ts, _ = span(quote.sent for quote in quotes_by_request.get(key, []))
        response_types = [
            r.tag(694)
            for quote_id in quote_ids
            for r in responses_by_quote.get(quote_id, [])
        ]
        default_outcome = "unanswered" if quote_ids else "unquoted"
        outcome = (
            "hit"
            if "1" in response_types
            else "passed" if response_types else default_outcome
        )
        latency_us = (
            (first_quote_ts - m.sent) // MICROSECOND
            if first_quote_ts and m.sent
            else None
        )
        yield key, m.tag(49), m.tag(55), m.sent, len(quote_ids), latency_us, outcome


def get_fills_by_execution_time(data):
    fills = [m for m in data.fills if m.tag(55) and get_execution_time(m)]
    return sorted(fills, key=lambda m: (get_execution_time(m), m.tag(17)))


def execution_bars(data):
    def get_bar_key(m):
        return m.tag(55), get_execution_time(m).replace(
            minute=0, second=0, microsecond=0
        )

    for key, fills in group_by(
        filter(is_priced, get_fills_by_execution_time(data)), get_bar_key
    ).items():
        prices = list(map(price, fills))
        ohlc = prices[0], max(prices), min(prices), prices[-1]
        yield *key, *ohlc, len(fills), *compute_volume_and_vwap(fills)


def fills_against_quotes(data):
    quotes = defaultdict(list)
    for m in data.fix("S"):
        bid_ask = present([number(m.tag(132)), number(m.tag(133))])
        if get_execution_time(m) and len(bid_ask) == 2:
            quotes[m.tag(55)].append(
                (get_execution_time(m), m.arrival, m.tag(117), sum(bid_ask) / 2)
            )
    for m in get_fills_by_execution_time(data):
        if price(m) is None:
            continue
        fill_ts = get_execution_time(m)
        candidates = [
            quote
            for quote in quotes[m.tag(55)]
            if fill_ts - timedelta(hours=1) <= quote[0] <= fill_ts
        ]
        quote_fields = [None] * 4
        if candidates:
            quoted_at, _, quote_id, mid = max(candidates)
            slippage = price(m) - mid if m.tag(54) == "1" else mid - price(m)
            quote_fields = quote_id, quoted_at, mid, slippage
        yield m.tag(17), m.tag(55), fill_ts, price(m), *quote_fields


def running_positions(data):
    positions = Counter()
    for m in get_fills_by_execution_time(data):
        if m.tag(56) and (quantity(m) or 0) > 0:
            key = (m.tag(56), m.tag(55))
            signed_qty = quantity(m) if m.tag(54) == "1" else -quantity(m)
            positions[key] += signed_qty
            yield m.tag(17), *key, get_execution_time(m), signed_qty, positions[key]


def match_fills_to_bookings(data):
    fill_quantities = {m.tag(17): quantity(m) for m in data.fills}
    bookings_by_exec_id = group_by(data.open_bookings, lambda m: m.field("ExecRef"))
    for key in {*fill_quantities, *bookings_by_exec_id} - {None}:
        bookings = bookings_by_exec_id.get(key, [])
        notionals = present(number(m.field("Notional")) for m in bookings)
        notional = sum(notionals) if notionals else None
        if key not in fill_quantities:
            status = "no_fill"
        elif len(bookings) != 1:
            status = "booked_twice" if bookings else "not_booked"
        else:
            status = (
                "matched"
                if notionals and notional == fill_quantities[key]
                else "amount_differs"
            )
        yield key, fill_quantities.get(key), len(bookings), notional, status


# Trades


def trade_blotter(data):
    for guid, group in data.trades("STV", "XML").items():
        if candidates := [m for m in group if m.format == "STV" or m.root is not None]:
            m = max(candidates, key=revision_order)
            text_fields = map(
                m.field, ("EventKind", "Product", "Portfolio", "Party", "Ccy")
            )
            revision = whole(m.field("Revision"))
            yield guid, m.delivery_id, m.content_type, revision, *text_fields, *get_notional_and_execution_time(
                m
            )


def settlement_ladder(data):
    cash_flows = defaultdict(list)
    balances = Counter()
    for m in data.open_bookings:
        legs = (
            m.stv.arrays.get(name, []) for name in ("LegDate", "LegCcy", "LegAmount")
        )
        for day, ccy, amount in zip(*legs):
            if f.any_date(day) and ccy and number(amount) is not None:
                cash_flows[ccy, f.any_date(day)].append(number(amount))
    for (ccy, day), amounts in sorted(cash_flows.items()):
        balances[ccy] += sum(amounts)
        inflow = sum(a for a in amounts if a > 0)
        outflow = sum(-a for a in amounts if a < 0)
        yield ccy, day, len(amounts), inflow, outflow, sum(amounts), balances[ccy]


def counterparty_exposure(data):
    rollup = defaultdict(list)
    for m in data.open_bookings:
        ccy = m.field("Ccy")
        notional = number(m.field("Notional"))
        party = m.field("Party") or ""
        product = m.field("Product") or ""
        if ccy and notional is not None:
            amounts = abs(notional), (
                0 if m.field("Cleared") == "true" else abs(notional)
            )
            rollup["product", ccy, party, product].append(amounts)
            rollup["party", ccy, party, None].append(amounts)
            rollup["ccy", ccy, None, None].append(amounts)
    return [
        (*key, len(amounts), *map(sum, zip(*amounts)))
        for key, amounts in rollup.items()
    ]


def trade_version_history(data):
    for guid, group in data.trades("STV", "XML").items():
        runs = groupby(
            group, lambda m: (m.payload, m.effective_date, m.termination_date)
        )
        versions = [list(run) for _, run in runs]
        for version, (run, next_run) in enumerate(pairwise([*versions, None]), 1):
            validity = run[0].ingest_ts, next_run and next_run[0].ingest_ts
            yield guid, version, run[0].delivery_id, *validity, next_run is None, len(
                run
            )


def trade_amendment_changes(data):
    for guid, group in data.trades("STV").items():
        revisions = {whole(m.field("Revision")): m.stv.properties for m in group}
        for old_rev, new_rev in pairwise(sorted(present(revisions))):
            for name in {*revisions[old_rev], *revisions[new_rev]} - {"Revision"}:
                old = revisions[old_rev].get(name)
                new = revisions[new_rev].get(name)
                if old != new:
                    change = (
                        "added"
                        if old is None
                        else "removed" if new is None else "changed"
                    )
                    yield guid, old_rev, new_rev, name, old, new, change


def live_trades_by_day(data):
    date_ranges = defaultdict(list)
    for *_, m in data.trades("STV", "XML").values():
        start = f.any_date(m.effective_date)
        end = f.any_date(m.termination_date) if m.termination_date else date.max
        if start and end and start <= end:
            date_ranges[m.content_type].append((start, end))
    for day in (date(2024, 1, 1) + timedelta(n) for n in range(366)):
        for content_type in ("RAW", "XML"):
            live = [
                (start, end)
                for start, end in date_ranges[content_type]
                if start <= day <= end
            ]
            yield day, content_type, len(live), *(
                sum(bounds[i] == day for bounds in live) for i in (0, 1)
            )


def double_bookings(data):
    def get_match_key(m):
        return (
            m.field("Party"),
            m.field("Product"),
            m.field("Ccy"),
            get_notional_and_execution_time(m)[0],
        )

    valid = [
        m
        for m in data.open_bookings
        if None not in get_match_key(m) and get_notional_and_execution_time(m)[1]
    ]
    for key, group in group_by(valid, get_match_key).items():
        for (a, a_time), (b, b_time) in combinations(
            sorted((m.guid, get_notional_and_execution_time(m)[1]) for m in group), 2
        ):
            if (gap_seconds := int(abs(a_time - b_time).total_seconds())) <= 300:
                yield a, b, *key, gap_seconds


def trade_lineage_rollup(data):
    parents = {guid: m.field("ParentRef") for guid, m in data.bookings.items()}
    descendants_by_guid = defaultdict(list)
    for guid, m in data.bookings.items():
        for depth, ancestor in enumerate(walk_ancestors(guid, parents)[0][1:], 1):
            descendants_by_guid[ancestor].append(
                (depth, m.field("EventKind") != "CANCEL")
            )
    for guid, parent in parents.items():
        descendants = descendants_by_guid[guid]
        metrics = (
            len(descendants),
            sum(is_open for _, is_open in descendants),
            max(descendants, default=[0])[0],
        )
        yield guid, parent if parent in parents else None, *metrics


def components(edges):
    """Map each node to the set of nodes in its connected component."""
    groups = {}
    for a, b in edges:
        smaller, larger = sorted(
            [groups.setdefault(a, {a}), groups.setdefault(b, {b})], key=len
        )
        if smaller is not larger:
            larger |= smaller
            groups.update(dict.fromkeys(smaller, larger))
    return groups


def linked_trade_groups(data):
    linked_refs = {
        guid: m.stv.arrays.get("LinkedRef", []) for guid, m in data.bookings.items()
    }
    groups = components(
        (guid, ref) for guid in linked_refs for ref in linked_refs[guid] if ref
    )
    for guid in data.bookings:
        members = groups.get(guid, {guid}) & data.bookings.keys()
        yield guid, min(members), len(members)


# Results maintained by streaming queries


def stream_reject_rate_alerts(data):
    windows = defaultdict(list)
    slide = timedelta(minutes=15)
    for m in data.queue:
        latest_window_start = m.ingest_ts - (m.ingest_ts - datetime.min) % slide
        for offset in range(4):
            windows[m.feed, latest_window_start - offset * slide].append(bool(m.reason))
    for key, rejected in windows.items():
        if sum(rejected) >= 2 and 10 * sum(rejected) >= len(rejected):
            yield *key, len(rejected), sum(rejected), sum(rejected) / len(rejected)


def stream_search_alerts(data):
    for search_id, matches in find_search_matches(data).items():
        yield from ((search_id, m.delivery_id, m.guid, m.ingest_ts) for m in matches)


def stream_upsert_latest_trades(data):
    for guid, group in data.trades("STV", "XML").items():
        m = group[-1]
        metadata = m.filename, m.content_type, m.effective_date, m.termination_date
        yield guid, m.delivery_id, m.ingest_ts, *metadata, len(group)


def stream_sender_sessions(data):
    valid = sorted(
        (m for m in data.fix() if m.tag(49) and m.sent), key=lambda m: m.sent
    )
    for sender, group in group_by(valid, lambda m: m.tag(49)).items():
        sessions = []
        for m in group:
            if not sessions or m.sent - sessions[-1][-1].sent > HALF_HOUR:
                sessions.append([])
            sessions[-1].append(m)
        for session in sessions:
            type_counts = Counter(m.tag(35) for m in session)
            yield sender, session[0].sent, session[-1].sent, len(session), type_counts[
                "D"
            ], type_counts["R"]


def stream_unanswered_orders(data):
    reports = group_by(
        (m for m in data.fix("8") if m.sent), lambda m: (m.tag(11), m.tag(56))
    )
    for m in data.fix("D"):
        if m.tag(11) and m.sent and m.tag(43) != "Y":
            order_reports = reports.get((m.tag(11), m.tag(49)), [])
            if not any(
                abs(report.sent - m.sent) <= timedelta(seconds=5)
                for report in order_reports
            ):
                yield m.delivery_id, m.tag(11), m.tag(49), m.tag(55), m.sent


def stream_open_orders(data):
    reports = [m for m in data.fix("8") if m.tag(37) and m.tag(43) != "Y"]
    orders = group_by(reports, lambda m: m.tag(37)).values()
    latest_reports = [max(group, key=lambda m: m.sent_order) for group in orders]
    open_orders = [m for m in latest_reports if m.tag(39) in ("0", "1")]
    for key, group in group_by(open_orders, lambda m: (m.tag(55), m.tag(54))).items():
        yield *key, len(group), sum(number(m.tag(151)) or 0 for m in group)


# Stored history

STREAM_BY_FOLDER = {"HIVE_FIX": "FIX", "HIVE_XMLTXT": "XML_TXT"}


def parse_valid_lines(data):
    """Yield the line id, stream and document for each valid line in the text tables."""
    for row in data.table("table_lines"):
        stream, parts = STREAM_BY_FOLDER.get(row["folder"]), row["line_text"].split(",")
        values = [None if part == "null" else part for part in parts]
        has_inline_raw = len(parts) == 9 and parts[8].startswith("8=FIX")
        if stream == "FIX" and (len(parts) == 8 or has_inline_raw):
            fields = {f"tag{tag}": part for tag, part in zip(f.INDEXED_TAGS, parts[1:])}
            yield row["line_id"], stream, {"id": values[0], **fields}
        elif (
            stream == "XML_TXT" and len(parts) in (4, 5) and parts[2] in ("RAW", "XML")
        ):
            names = ("id", "sourceId", "contentType", "tradeId")
            yield row["line_id"], stream, dict(zip(names, values))


def group_archive_files(data):
    """Group archive files by stream and document id."""

    def parse_key(row):
        match = re.fullmatch(
            r"(?s)/input/(FIX|XML_TXT)/(.*?)(\([0-9]{1,9}\))?", row["file_path"]
        )
        return match and (match[1], match[2])

    return {
        key: rows
        for key, rows in group_by(data.table("archive_files"), parse_key).items()
        if key
    }


def search_stored_history(data):
    files = group_archive_files(data)
    documents = list(parse_valid_lines(data))
    for search_id, query in (row.values() for row in data.table("dashboard_searches")):
        matcher = build_matcher(query)
        hits = Counter(
            (stream, d["id"]) for _, stream, d in documents if matcher and matcher(d)
        )
        if not hits:
            yield search_id, bool(matcher), 0, None, None, None, None, None
        for key, count in hits.items():
            for file in files.get(key, [{}]):
                file_fields = file.get("file_path"), file.get("file_text")
                yield search_id, True, hits.total(), *key, count, *file_fields


def migrate_stored_history(data):
    table_keys = set()
    for line_id, stream, fields in parse_valid_lines(data):
        doc_id, *values = fields.values()
        table_keys.add((stream, doc_id))
        padded = [*values, *[None] * 3] if stream == "FIX" else [*[None] * 7, *values]
        yield line_id, None, stream, doc_id, *padded
    for key, files in group_archive_files(data).items():
        for path, _, text in (file.values() for file in files if key not in table_keys):
            m = Message(payload_type="FIX", raw_message=text.encode())
            xml_prefix = re.match(
                r'(?s)(<\?xml version="1.0" \?>\n<message>.*?</message>)?', text
            )[0]
            if key[0] == "FIX" and not m.reason:
                yield None, path, *key, *tags(m), None, None, None
            elif key[0] == "XML_TXT" and text != xml_prefix:
                yield None, path, *key, *[None] * 8, (
                    "RAW" if xml_prefix else "XML"
                ), key[1]


def expire_stored_history(data):
    line_counts = Counter(
        (STREAM_BY_FOLDER[row["folder"]], row["line_text"].split(",")[0])
        for row in data.table("table_lines")
        if row["folder"] in STREAM_BY_FOLDER and row["line_text"]
    )
    held_keys = {
        (row["stream_name"], row["doc_id"]) for row in data.table("fetch_requests")
    }
    files = group_archive_files(data)
    for key in {*line_counts, *files}:
        last_modified = max(
            (file["modified_ts"] for file in files.get(key, [])), default=None
        )
        counts = line_counts[key], len(files.get(key, []))
        if last_modified is None or last_modified >= datetime(2024, 1, 8):
            yield *key, last_modified, (
                "current" if last_modified else "undated"
            ), *counts, 0, 0
        elif key in held_keys:
            yield *key, last_modified, "held", *counts, 0, 0
        else:
            yield *key, last_modified, "expired", 0, 0, *counts
