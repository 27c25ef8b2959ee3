"""Test data builders. All messages here, valid or corrupt, are synthetic."""

import base64
import gzip
import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from dealtape.schemas import TABLE_SCHEMAS
from dealtape.sources.envelopes import as_envelopes
from tests.support.formats import SOH, encode_fix_fields, fix_checksum

START_TIME = datetime(2024, 3, 1, 9)

TEXT = pa.string()
BYTES = pa.binary()
LONG = pa.int64()
TIME = pa.timestamp("us")
MAP_ENTRIES_TYPE = pa.list_(
    pa.struct({"entry_name": TEXT, "text_value": TEXT, "bytes_value": BYTES})
)
SCHEMAS = {
    "queue_messages": {
        "delivery_id": LONG,
        "feed": TEXT,
        "ingest_ts": TIME,
        "guid": TEXT,
        "filename": TEXT,
        "payload_type": TEXT,
        "raw_message": BYTES,
        "effective_date": TEXT,
        "termination_date": TEXT,
    },
    "topic_records": {
        "seq": LONG,
        "shard": pa.int32(),
        "ingest_ts": TIME,
        "record_value": BYTES,
    },
    "map_messages": {
        "message_id": LONG,
        "feed": TEXT,
        "ingest_ts": TIME,
        "entries": MAP_ENTRIES_TYPE,
    },
    "text_messages": {
        "message_id": LONG,
        "feed": TEXT,
        "ingest_ts": TIME,
        "body_text": TEXT,
    },
    "landed_lines": {"line_id": LONG, "feed": TEXT, "line_text": TEXT},
    "table_lines": {
        "line_id": LONG,
        "folder": TEXT,
        "file_name": TEXT,
        "line_text": TEXT,
    },
    "archive_files": {"file_path": TEXT, "modified_ts": TIME, "file_text": TEXT},
    "fetch_requests": {"case_id": LONG, "stream_name": TEXT, "doc_id": TEXT},
    "saved_searches": {
        "search_id": LONG,
        **dict.fromkeys(
            ("index_name", "field_name", "match_kind", "term", "upper_term"), TEXT
        ),
    },
    "feed_routes": {
        "feed": TEXT,
        "path_no": pa.int32(),
        "input_queue": TEXT,
        "output_queue": TEXT,
    },
    "dashboard_searches": {"search_id": LONG, "search_text": TEXT},
}
SCHEMAS["watched_messages"] = SCHEMAS["queue_messages"]


def write_rows(path, table, rows):
    """Write tuples to a Parquet file using the schema of the given landed table."""
    schema = pa.schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def fix(msg_type, *fields):
    """Build a valid FIX message of the given type from additional (tag, value) fields."""
    body = [(35, msg_type), *fields]
    framed = [(8, "FIX.4.4"), (9, len(encode_fix_fields(body))), *body]
    return encode_fix_fields([*framed, (10, fix_checksum(framed))]).decode()


def stv(**properties):
    return "".join(f"{{{key}}}={value}\n" for key, value in properties.items())


def format_fix_timestamp(timestamp):
    return timestamp.strftime("%Y%m%d-%H:%M:%S.%f")


def make_queue_row(
    delivery_id,
    payload_type,
    payload,
    guid="g",
    at=START_TIME,
    feed="feed1",
    filename="f",
):
    """Build a row for the `queue_messages` table."""
    raw_message = payload.encode() if isinstance(payload, str) else payload
    return delivery_id, feed, at, guid, filename, payload_type, raw_message, None, None


def make_envelopes_df(spark, rows):
    return as_envelopes(spark.createDataFrame(rows, TABLE_SCHEMAS["queue_messages"]))


EDGE_CASE_STRINGS = [
    "",
    " ",
    "a,b",
    "a=b=c",
    '<b class="x">&amp;</b>',
    " padded\t",
    "line\nbreak",
    "back\\slash $1",
    "\x00\x02\x7f",
    "\u00a0é\u0085\u2028",
    "\U0001f4c8",
    "\uffee",
    "55=inside",
    "null",
    "'",
]
AMOUNTS = [
    "100",
    "100.0",
    "250.5",
    "0",
    "-7.000001",
    "999999999999.999999",
    "1e3",
    "1.",
    " 5",
    "",
]
DATES = [
    "2024-03-01",
    "03/05/2024",
    "20240229",
    "2023-12-31",
    "2024-01-01",
    "2024-12-31",
    "2025-06-01",
    "2023-02-29",
    "2024-3-1",
    " 2024-03-01",
    "0000-01-01",
    "",
]

# Synthetic payloads covering the valid and invalid cases of each validation rule.
EDGE_CASE_FIX = [
    "",
    "hello",
    fix("0")[:-1],
    fix("0") + SOH,
    fix("0") + "\n",
    fix("0")[:-4] + "000" + SOH,
    fix("0")[:-4] + SOH,
    fix("0").replace("35=0", "035=0"),
    fix("0", (1234567890, "long tag")),
    fix("0", (10, "early"), (89, "signature"), (49, "late header"), (8, "again")),
    fix("0").replace("9=5", "9=x"),
]
EDGE_CASE_STV = [
    "",
    "\n\n",
    "no braces",
    "{A}=1\n\n{B}=2",
    "\n{A}=1",
    "}A{=1",
    "{L[1]}=",
    "{L[1]}===",
    "{M.k}=",
    "{M.k}=\n{M.k}=2\n{M.a.b}=3",
    "{M.k}=2\n{M.k}",
    "{1 x[1]}=a",
    "{.k}=a",
    "{[}=a",
    "{A}=1\r\n\r\n",
    "A}=1\nx=y{Party}=2\n{a=b}=c\n{{C}=3\n{}=4",
    "{A.B[1]}=x\n{A.B}=y\n{A[2].c}=z\n{A}=w\n{A-.x}=v",
    '{M.<}=1\n{M.;}=2\n{M.&}=3\n{M."}=4\n{M.\t}=5\n'
    "{M.\U0001f4c8}=6\n{M.\uffee}=7\n{M.}=8\n{M.&lt;}=9",
]
EDGE_CASE_XML = [
    "",
    " \n",
    "<a><b>",
    "<Deal/><Deal/>",
    "<Deal>&</Deal>",
    "<Deal/>junk",
    "<Deal><x:y/></Deal>",
    '<!DOCTYPE Deal [<!ENTITY a "b">]><Deal><Party>&a;</Party></Deal>',
    '<?xml version="1.0" encoding="ISO-8859-1"?><Deal xmlns="urn:x"><Party>é</Party></Deal>',
    "<Deal><!-- <!DOCTYPE --><Party> <![CDATA[<A>]]><!-- no -->&amp;&#66; </Party></Deal>",
    "<Deal><Party>1</Party><Party>2</Party></Deal>",
    "<Deal><Legs><Leg><Ccy>EUR</Ccy><Leg/></Leg></Legs><Leg/><Legs><Leg/></Legs><Product/></Deal>",
]


class EdgeCaseGenerator(random.Random):
    """Generate messages from small value pools to force key collisions and boundary timestamps."""

    # Covers midnight, the load boundaries, and New York's daylight saving time gap.
    MOMENTS = [
        datetime(2024, 2, 27, 23, 30),
        datetime(2024, 3, 1, 9),
        datetime(2024, 3, 7),
        datetime(2024, 3, 10, 2),
        datetime(2024, 3, 11),
    ]
    SECONDS = [0, 0, 5, 5.000001, 59.999999, 60, 300, 301, 1800, 3600, 5400.000001]

    def one(self, *values):
        return self.choice(values)

    def time(self):
        return self.choice(self.MOMENTS) + timedelta(seconds=self.choice(self.SECONDS))

    def fix_time(self):
        invalid_times = [
            "",
            "20240230-09:00:00",
            "20240301-24:00:00",
            "20240301-09:00:60",
        ]
        return (
            format_fix_timestamp(self.time())
            if self.random() < 0.9
            else self.choice(invalid_times)
        )

    def amount(self):
        return self.choice(AMOUNTS[: self.one(3, 10)])

    def name(self, prefix, cardinality):
        return f"{prefix}{self.randrange(cardinality)}" if self.random() < 0.93 else ""

    def fix_message(self):
        fields = [
            (49, self.name("DESK", 2)),
            (56, self.name("DESK", 2)),
            (34, self.one(*range(9), "007", "x", 16383, 16384, 16386, 999999999)),
            (43, self.one("N", "N", "N", "Y")),
            (52, self.fix_time()),
            (60, self.fix_time()),
            (75, self.one("20240301", "20240304", "20240230", "2024-03-01")),
            (11, self.name("C", self.one(3, 60))),
            (41, self.name("C", 70)),
            (37, self.name("O", 40)),
            (17, self.name(self.one("E", "\uffee", "\U0001f4c8"), 60)),
            (150, self.one("F", "F", "F", "5", "0")),
            (39, self.one(*"0124")),
            (55, self.one("ABC", "ABC", "abc", " ABC", "")),
            (54, self.one(*"125")),
            (40, self.one(*"12")),
            (131, self.name("R", 40)),
            (117, self.name("Q", 60)),
            (694, self.one(*"16")),
            (58, self.choice(EDGE_CASE_STRINGS)),
            *((tag, self.amount()) for tag in (31, 32, 38, 132, 133, 151)),
            (555, self.one(1, 2, "x")),
        ]
        fields = [field for field in fields if self.random() < 0.96]
        group_tags = (
            600,
            600,
            609,
            624,
            556,
            685,
            566,
            448,
            448,
            447,
            452,
            802,
            523,
            523,
            803,
        )
        for tag in self.choices(group_tags, k=self.one(0, 4, 12)):
            fields.append((tag, self.choice(AMOUNTS + EDGE_CASE_STRINGS)))
        return fix(self.one(*"888888DDGGFRSSSA0", "AJ", ""), *fields)

    def trade_fields(self):
        offset = self.one("Z", "Z", "+01:00", "-00:30", "+24:00", "")
        fields = {
            "Origin": self.one("NORTH", "north", ""),
            "Revision": self.one(0, 1, 2, 3, "02", "x"),
            "EventKind": self.one("NEW", "NEW", "AMEND", "CANCEL", "cancel"),
            "Product": self.one("Bond", "Bond", "Bond", ""),
            "Portfolio": self.choice(EDGE_CASE_STRINGS[:6]),
            "Party": self.one("CP1", " CP1 ", "CP1", ""),
            "Notional": self.choice(AMOUNTS[: self.one(2, 2, 10)]),
            "Ccy": self.one("EUR", "EUR", "EUR", "eur", ""),
            "ExecutedAt": self.time().strftime("%Y-%m-%dT%H:%M:%S") + offset,
            "ExecRef": self.name("E", 70),
            "ParentRef": self.name("T", 160),
            "Cleared": self.one("true", "TRUE", "false"),
            "NeedsReview": self.one("true", "false", "maybe"),
        }
        return [(key, value) for key, value in fields.items() if self.random() < 0.95]

    def stv_message(self):
        lines = self.trade_fields() + self.sample(self.trade_fields(), self.one(0, 2))
        leg_values = {
            "LegDate": DATES[:-1],
            "LegCcy": ["EUR", "USD", " "],
            "LegAmount": AMOUNTS[:-1],
        }
        for name in self.choices(list(leg_values), k=9):
            lines.append(
                (f"{name}[{self.randrange(3)}]", self.choice(leg_values[name]))
            )
        for _ in range(self.one(0, 0, 1, 2)):
            lines.append(
                ("LinkedRef[1]", self.name(self.one("T", "T", "POOL"), 150) or " ")
            )
        lines.append(
            (
                self.one("Ext.a", "Ext.a.b", "Audit.By"),
                self.choice(EDGE_CASE_STRINGS[7:]),
            )
        )
        line_ending = self.one("\n", "\n", "\r\n")
        return "".join(f"{{{key}}}={value}{line_ending}" for key, value in lines)

    def xml_message(self):
        return (
            f"<Deal>{''.join(f'<{k}>{v}</{k}>' for k, v in self.trade_fields())}</Deal>"
        )

    def payloads(self):
        """Return (payload type, raw bytes) pairs."""
        messages_by_type = {
            "FIX": EDGE_CASE_FIX + [self.fix_message() for _ in range(900)],
            "TXT": EDGE_CASE_STV + [self.stv_message() for _ in range(350)],
            "XML": EDGE_CASE_XML + [self.xml_message() for _ in range(80)],
        }
        payloads = []
        for payload_type, messages in messages_by_type.items():
            for data in map(str.encode, messages):
                if self.random() < 0.15:
                    multi_member_gzip = gzip.compress(data[:9]) + gzip.compress(
                        data[9:]
                    )
                    payloads.append(
                        (
                            f"COMP_{payload_type}",
                            self.one(gzip.compress(data), multi_member_gzip),
                        )
                    )
                else:
                    payloads.append(
                        (
                            self.one(
                                *[payload_type] * 8,
                                f" {payload_type}\r",
                                f" COMP_{payload_type}",
                            ),
                            data,
                        )
                    )
        gzipped_xml = gzip.compress(b"<Deal/>")
        valid_fix = fix("B", (58, "a\ufffdb")).encode()
        invalid_utf8_fix = valid_fix.replace("\ufffd".encode(), b"\xe2\x82")
        return payloads + [
            (None, b"<Deal/>"),
            (None, None),
            ("FIX", None),
            ("COMP_FIX", None),
            ("fix", valid_fix),
            ("", b"{A}=1"),
            ("FIX", invalid_utf8_fix),
            ("COMP_FIX", gzip.compress(invalid_utf8_fix)),
            ("TXT", b"{A}=\xff\xed\xa0\x80\xf0\x9f"),
            ("COMP_FIX", valid_fix),
            ("COMP_TXT", b"no braces"),
            ("COMP_XML", b""),
            ("COMP_XML", gzip.compress(b"")),
            ("COMP_XML", gzipped_xml[:-1]),
            ("COMP_XML", gzipped_xml + b"junk"),
            ("COMP_XML", gzipped_xml[:-8] + bytes(8)),
        ]

    def queue(self):
        messages = []
        for payload_type, data in self.payloads():
            guid = self.one(
                *[self.name("T", 150)] * 12, None, "null", "UNASSIGNED", 'a,"b"\né'
            )
            filename = self.one(
                *(f"file{n}" for n in range(14)), "hot", "hot", "a,b", "", None
            )
            dates = self.choices([*DATES, None], k=2)
            messages += [(guid, filename, payload_type, data, *dates)] * self.one(
                *[1] * 9, 3
            )
        self.shuffle(messages)
        feeds = ("feed1", "feed1", "feed2", "feed6", "feed7", "Feed 1/é=%", "")
        return [
            (10**10 + n, self.one(*feeds), self.time(), *m)
            for n, m in enumerate(messages)
        ]

    def topic(self, queue_rows):
        # Synthetic malformed records; | is a placeholder for the delimiter.
        templates = [b"", b"|", b"|||x", b"a|:b||x", b"\xff|b|COMP_XML|\xc3"]
        templates += [b"a|b|XML|" + suffix for suffix in (b"", b"x|y", b"x||", b"x|:")]
        records = [None, *(template.replace(b"|", b"::::::") for template in templates)]
        for row in self.sample(queue_rows, 500):
            header_fields = [(text or "").encode() for text in row[3:6]]
            records += [b"::::::".join([*header_fields, row[6] or b""])] * self.one(
                1, 1, 2
            )
        rows = [
            (n // 3, n % 3, self.time(), record) for n, record in enumerate(records)
        ]
        return rows + self.sample(rows, 60)


def make_map_rows(queue_rows):
    field_names = (
        "guid",
        "filename",
        "type",
        "raw_message",
        "effective_date",
        "termination_date",
    )
    entry_lists = [
        None,
        [],
        [None, (None, "x", None), ("GUID", "miscased", None)],
        [("guid", "first", None), ("guid", None, b"last"), ("type", "COMP_FIX", None)],
        [("type", "XML", None), ("raw_message", None, b"wrong slot")],
    ]
    for row in queue_rows[:60]:
        text_values = [*row[3:6], "text é", *row[7:]]
        entry_lists.append(
            [(name, text, row[6]) for name, text in zip(field_names, text_values)]
        )
    return [(n, "feed1", START_TIME, entries) for n, entries in enumerate(entry_lists)]


def landed_lines(queue_rows):
    field_names = (
        "guid",
        "filename",
        "type",
        "raw_message",
        "effective_date",
        "termination_date",
    )
    valid_line = '{"guid":"g","type":"XML","raw_message":"PGEvPg=="}'
    # Synthetic corruptions of a valid line: appended suffixes and substring replacements.
    suffixes = ["\r", "x", "]", valid_line, f",{valid_line}", ',{"guid":1}]']
    replacements = [
        ('"', "'"),
        ('"guid"', '"GUID"'),
        *(('"g"', value) for value in ("5", '["g"]')),
        *(
            ('"PGEvPg=="', value)
            for value in ("1234", '"1234"', "true", '"true"', "1e10", "[ 1]")
        ),
        *(
            ("PGEvPg==", encoded)
            for encoded in ("", "PGEvPg", "PGEvPg=\\n=", "PG-_Pg==")
        ),
        *(
            ("{", "{" + extra_field)
            for extra_field in (
                '"guid":"earlier",',
                '"n":NaN,',
                '"via":{"guid":1e400},',
            )
        ),
    ]
    lines = ["", " ", "null", "7", '"text"', "{}", f"[{valid_line}]", valid_line[:-1]]
    lines += [f" {valid_line}{suffix}" for suffix in suffixes] + [
        valid_line.replace(*r) for r in replacements
    ]
    for row in queue_rows[:80]:
        encoded = None if row[6] is None else base64.b64encode(row[6]).decode()
        lines.append(json.dumps(dict(zip(field_names, [*row[3:6], encoded, *row[7:]]))))
    return [(n, "feed1", line) for n, line in enumerate(lines)]


TABLE_LINES = [
    (
        "HIVE_FIX",
        "f1,D,DESK1,20240102-09:30:00.250,20240310-02:30:00,20240102,  BOND 7Y,TNOTE",
    ),
    (
        "HIVE_FIX",
        "f1,D,DESK1,20240102-09:30:00.1234567,20240230-09:30:00,2024-01-02,,,8=FIX.4.4",
    ),
    ("HIVE_FIX", "null,0,null,20240102-09:30:02.00956,,00000101,,"),
    ("HIVE_FIX", 'f3,R,DESK1,,,,"SWAP,7Y",IRS'),
    ("HIVE_FIX", "f4"),
    ("HIVE_FIX", ""),
    ("HIVE_XMLTXT", "t1,null,RAW,t1"),
    ("HIVE_XMLTXT", "t1,null,RAW,t1,"),
    ("HIVE_XMLTXT", "null,,XML,null,<a/>"),
    ("HIVE_XMLTXT", "t2,a,b,RAW,t2"),
    ("HIVE_XMLTXT", ",x"),
    ("ELSEWHERE", "t9,a,RAW,t9"),
]
XML_FORM_START = '<?xml version="1.0" ?>\n<message>'
ARCHIVE_FILES = {
    "/input/FIX/f1": "58=Dispute,dispute dispute undisputed _DISPUTE_ édispute dispute2",
    "/input/FIX/f1(0)": f"{XML_FORM_START}</message>margin  call, MARGIN CALL, margin\ncall",
    "/input/FIX/f1(1)(02)": "unw\u0130nd di\u017fpute Unwind",
    "/input/FIX/f1(1234567890)": "",
    "/input/FIX/f3(1)\n": "",
    "/input/FIX/(3)": "",
    "/input/XML_TXT/t1": f"{XML_FORM_START}é\U0001f4c8</message>{{A}}=</message>",
    "/input/XML_TXT/t2": f"{XML_FORM_START}cut",
    "/input/XML_TXT/sub/t3": "<message></message>",
    "/input/fix/f1": "unwind",
    "/input/_tmp/t1": "",
    "/input/FIX/f4": fix("R", (49, "DESK2"), (600, "SWAP,7Y")),
    "/input/FIX/f4(0)": fix("R", (49, "DESK2"), (600, "SWAP,7Y")),
    "/input/FIX/f4(1)": fix("R")[:-4] + "999",
    "/input/FIX/null": fix("0"),
    "/input/XML_TXT/t4": f"{XML_FORM_START}</message>{{A}}=1",
    "/input/XML_TXT/t4(0)": f"{XML_FORM_START}</message>",
}
# CURRENT_FILES are modified exactly at the retention cutoff, all other files just before it.
CUTOFF = datetime(2024, 1, 8)
CURRENT_FILES = {"/input/XML_TXT/t4(0)", "/input/FIX/null"}
SEARCH_QUERIES = [
    *(
        "*",
        "DESK1",
        "NOT NOT desk1",
        "NOT id:*",
        "(D OR 0) AND tag49:desk?",
        "D OR 0 AND null",
    ),
    *(
        'tag600:"bond 7y"',
        "tag75:[20240102 TO *]",
        "id:[* TO f1]",
        "t1 NOT(contentType:XML)",
    ),
    *(
        "O'Neil",
        '"OR"',
        "tag35:AND",
        "TAG35:D",
        "2024*30*",
        "tag52:*09?30?00.2*",
        "a\x7fb\u00a0",
    ),
    *(
        None,
        "",
        " ",
        "(a",
        "a)",
        "()",
        "a AND",
        "OR a",
        "a NOT",
        "a AND OR b",
        '"a',
        '"a"b',
        '""',
    ),
    *(
        "a~2",
        "a && b",
        "a -b",
        "a:(b)",
        "a:b:c",
        "[a TO]",
        "[a  TO b]",
        "{a TO b}",
        "a\\b",
    ),
]
FETCH_REQUESTS = [
    *[(1, "FIX", "f1"), (1, None, "f1"), (1, "FIX", None)] * 2,
    *((2, "FIX", doc_id) for doc_id in ("f1", "F1", "f1(1)", "f3", "", "t1")),
    (3, "XML_TXT", "sub/t3"),
    (3, "fix", "f1"),
]
SEARCH_CONDITIONS = [
    (1, "fix", "tag49", "exact", "DESK1", None),
    (1, "fix", "tag49", "exact", "DESK1", None),
    (1, "fix", "tag52", "range", "20240301", "20240307-00:00:00.000000"),
    (2, "fix", "tag609", "exact", "", "ignored"),
    (3, "fix", "tag600", "prefix", "", None),
    (4, "fix", "tag600", "range", "\uffee", None),
    (5, "xml_txt", "effectiveDate", "range", None, None),
    (6, "xml_txt", "id", "prefix", "T1", None),
    (6, "xml_txt", "id", "range", None, "T14"),
    (7, "xml_txt", "tradeId", "exact", 'a,"b"\né', None),
    (8, "fix", "id", "prefix", "T", None),
    (8, "xml_txt", "id", "prefix", "T", None),
    (9, "fix", "tag49", "prefix", "DESK_", None),
    (10, "fix", "tag35", "range", "S", "D"),
    (11, "fix", "tag35", "exact", "D", None),
    (11, "fix", "tag35", "exact", None, None),
    (12, "fix", "tag35", "like", "D", None),
    (13, None, "tag35", "exact", "D", None),
    (14, "fix", "sourceId", "exact", "hot", None),
    (15, "xml_txt", "sourceid", "exact", "hot", None),
    (16, "fix", "tag35", None, "D", "E"),
    (17, "fix", "tag600", "prefix", "\u00a0", None),
]


def write_edge_case_tables(output_dir, seed=1):
    """Write all landed tables to `output_dir` and return that path."""
    generator = EdgeCaseGenerator(seed)
    queue_rows = generator.queue()
    indented = [f"\t {text}" for text in EDGE_CASE_FIX + EDGE_CASE_STV + EDGE_CASE_XML]
    bodies = [None, "", " \n", "junk", *indented]
    tables = {
        "queue_messages": queue_rows,
        "topic_records": generator.topic(queue_rows),
        "map_messages": make_map_rows(queue_rows),
        "text_messages": [
            (n, "feed1", START_TIME, body) for n, body in enumerate(bodies * 2)
        ],
        "landed_lines": landed_lines(queue_rows),
        "table_lines": [
            (n, folder, "f1", line) for n, (folder, line) in enumerate(TABLE_LINES)
        ],
        "archive_files": [
            (path, CUTOFF - timedelta(microseconds=path not in CURRENT_FILES), text)
            for path, text in ARCHIVE_FILES.items()
        ],
        "dashboard_searches": list(enumerate(SEARCH_QUERIES)),
        "watched_messages": queue_rows[:100],
        "fetch_requests": FETCH_REQUESTS,
        "saved_searches": SEARCH_CONDITIONS,
        "feed_routes": [(f"feed{n}", n, f"in{n}", f"out/{n}") for n in (1, 2, 3, 6, 7)],
    }
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return output_dir
