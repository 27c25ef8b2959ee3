"""Tests for the payload format expressions, using fixed and generated synthetic input."""

import gzip
from datetime import date, datetime
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealtape.functions import values
from dealtape.operators.normalize import (
    ValidationRules,
    merge_streams,
    normalize,
    outbound_payload,
    route_streams,
)
from dealtape.session import session_settings
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.formats import SOH, Message
from tests.support.made_up import make_queue_row, make_envelopes_df, fix

# Each example runs a Spark job over many messages, so use few examples and disable shrinking.
batch_settings = settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def batches_of(strategy):
    return st.lists(strategy, min_size=150, max_size=150)


def text_strategy(*parts, most):
    return st.lists(st.sampled_from(parts), max_size=most).map("".join)


def normalize_payloads(
    spark, payload_type, payloads, *columns, rules=ValidationRules()
):
    rows = [
        make_queue_row(n, payload_type, payload) for n, payload in enumerate(payloads)
    ]
    records_df = normalize(make_envelopes_df(spark, rows), rules).select(
        "delivery_id", *columns
    )
    return [row[1:] for row in sorted(collect_rows(records_df))]


def assert_matches_reference_parser(spark, payload_type, payloads):
    actual_rows = normalize_payloads(
        spark, payload_type, payloads, "reason", "payload", "xml_message"
    )
    for payload, (reason, text, xml) in zip(payloads, actual_rows, strict=True):
        reference = Message(*make_queue_row(0, payload_type, payload))
        assert (reason, text) == (reference.reason, reference.payload)
        assert xml == (None if reason else reference.xml)
        if xml:
            ElementTree.fromstring(xml)


def test_payload_type_determines_compression_and_format(spark):
    cases = {
        "FIX": (False, "FIX"),
        " FIX\r": (False, "FIX"),
        "PREFIX": (False, "FIX"),
        "COMP_FIX": (True, "FIX"),
        " COMP_TXT": (False, "STV"),
        "COMP_XML": (True, "XML"),
        "fix": (False, "XML"),
        "": (False, "XML"),
        None: (False, None),
    }
    records_df = normalize(
        make_envelopes_df(
            spark, [make_queue_row(0, payload_type, "x") for payload_type in cases]
        )
    )
    actual_df = records_df.select("payload_type", "compressed", "payload_format")
    assert_same_rows(
        actual_df,
        [(payload_type, *expected) for payload_type, expected in cases.items()],
    )


def test_fix_record_uses_first_tag_occurrence_and_groups_xml_by_section(spark):
    message = fix(
        "R", (49, "DESK1"), (600, "  BOND 7Y"), (600, "SWAP"), (58, "a=<b>"), (56, "V")
    )
    columns = ("tag35", "tag49", "tag52", "tag600", "xml_message")
    [record] = normalize_payloads(spark, "FIX", [message], *columns)
    assert record[:4] == ("R", "DESK1", "", "  BOND 7Y")
    assert record[4] == (
        '<?xml version="1.0"?><message><header><field tag="8">FIX.4.4</field>'
        '<field tag="9">51</field><field tag="35">R</field><field tag="49">DESK1</field>'
        '<field tag="56">V</field></header><body><field tag="600">  BOND 7Y</field>'
        '<field tag="600">SWAP</field><field tag="58">a=&lt;b&gt;</field></body>'
        f'<trailer><field tag="10">{message[-4:-1]}</field></trailer></message>'
    )


def test_merged_streams_contain_all_accepted_messages(spark):
    payloads = [
        ("FIX", fix("D")),
        ("TXT", "{A}=1"),
        ("XML", "<a><b>"),
        ("FIX", "broken"),
    ]
    rows = [make_queue_row(n, *payload) for n, payload in enumerate(payloads)]
    merged_df = merge_streams(route_streams(normalize(make_envelopes_df(spark, rows))))
    expected_rows = [
        ("FIX", "D", None),
        ("XML_TXT", None, "RAW"),
        ("XML_TXT", None, "XML"),
    ]
    assert_same_rows(merged_df.select("stream", "tag35", "content_type"), expected_rows)


def test_fix_checksum_validation(spark):
    heartbeat = (
        "8=FIX.4.4|9=49|35=0|49=DESK2|56=VENUE|34=2|52=20240102-09:30:01|10=224|"
    )
    messages = [
        text.replace("|", SOH)
        for text in (heartbeat, heartbeat.replace("=224", "=000"))
    ]
    assert normalize_payloads(spark, "FIX", messages, "reason") == [
        (None,),
        ("fix_bad_checksum",),
    ]
    unverified_rows = normalize_payloads(
        spark, "FIX", messages, "reason", rules=ValidationRules(verify_checksum=False)
    )
    assert unverified_rows == [(None,), (None,)]


def test_converts_stv_to_xml(spark):
    cases = {
        "{Desk}= Rates \n{Note}=\n": '<property name="Desk" value="Rates"/>',
        "{A}=1\n{A}=2": '<property name="A" value="1"/><property name="A" value="2"/>',
        "{Pair}=EUR/JPY=4": '<property name="Pair" value="EUR/JPY"/>',
        "{A}==x": '<property name="A" value=""/>',
        "{A}=\r\n{B}=1\r\n": '<property name="A" value=""/><property name="B" value="1"/>',
        'A}=<b> & "c"': '<property name="A" value="&lt;b&gt; &amp; &quot;c&quot;"/>',
        "{Leg[2]}=b\n{Leg[1]}=a": '<Leg><entry value="b"/><entry value="a"/></Leg>',
        "{A.B[1]}=x": '<A.B><entry value="x"/></A.B>',
        "{M.k}=\n{M.k}=2\n{M.a.b}=3": (
            '<M><property name="a.b" value="3"/><property name="k" value="2"/></M>'
        ),
        "{M.k}=1\n{Z[1]}=2\n{L[1]}=3\n{P}=4": (
            '<property name="P" value="4"/><L><entry value="3"/></L><Z><entry value="2"/></Z>'
            '<M><property name="k" value="1"/></M>'
        ),
    }
    xml_template = '<?xml version="1.0"?><message><data>{}</data></message>'
    expected_rows = [(xml_template.format(content),) for content in cases.values()]
    assert normalize_payloads(spark, "TXT", cases, "xml_message") == expected_rows
    full_value_rows = normalize_payloads(
        spark,
        "TXT",
        ["{P}=a=b"],
        "xml_message",
        rules=ValidationRules(full_values=True),
    )
    assert full_value_rows == [
        (xml_template.format('<property name="P" value="a=b"/>'),)
    ]


@batch_settings
@given(
    batches_of(
        text_strategy(
            "{",
            "}",
            "}",
            "=",
            "=",
            "\n",
            "[",
            ".",
            "a",
            "B",
            "1",
            " ",
            "<",
            "\r",
            most=9,
        )
    )
)
def test_arbitrary_stv_text_matches_reference_parser(spark, payloads):
    assert_matches_reference_parser(spark, "TXT", payloads)


STV_LINES = st.tuples(
    st.sampled_from(["{", "{", "{", "", "x{"]),
    st.sampled_from(
        ["a", "a[1]", "b[", "a.b", "a.<", "a.;", "a.b[", "a-.c", "1.a", "a.=", "a.{"]
    ),
    st.sampled_from(["}=v", "}=w", "}=\t&\x02é ", "}=a=b", "}==x", "}=", "}"]),
).map("".join)


@batch_settings
@given(batches_of(st.lists(STV_LINES, max_size=5).map("\n".join)))
def test_nearly_valid_stv_messages_match_reference_parser(spark, payloads):
    assert_matches_reference_parser(spark, "TXT", payloads)


FIX_FIELDS = st.tuples(
    st.sampled_from([1, 8, 10, 35, 49, 58, 89, 600, 630, 999999999, "07"]),
    text_strategy("a", "=", "&", '"', "\n", "\x1f", "é", "\U0001f4c8", "10=", most=3),
)


@batch_settings
@given(
    batches_of(
        st.tuples(
            st.lists(FIX_FIELDS, max_size=3), st.sampled_from([None, None, -1, -2, -8])
        )
    )
)
def test_arbitrary_fix_messages_match_reference_parser(spark, cases):
    assert_matches_reference_parser(
        spark, "FIX", [fix("D", *fields)[:end] for fields, end in cases]
    )


@batch_settings
@given(batches_of(st.lists(st.binary(max_size=6), min_size=1, max_size=3)))
def test_arbitrary_gzip_members_match_reference_parser(spark, cases):
    compressed_payloads = [b"".join(map(gzip.compress, members)) for members in cases]
    assert_matches_reference_parser(spark, "COMP_XML", compressed_payloads)


def test_decompressed_size_is_limited_to_16_mib(spark):
    sizes = [16 << 20, (16 << 20) + 1]
    compressed_payloads = [
        gzip.compress(b"x") + gzip.compress(b"x" * (size - 1)) for size in sizes
    ]
    actual_rows = normalize_payloads(
        spark, "COMP_XML", compressed_payloads, "reason", "plain_bytes"
    )
    assert actual_rows == [(None, sizes[0]), ("bad_gzip", None)]


def test_very_long_messages_match_reference_parser(spark):
    long_fix = fix("B", *((58, n) for n in range(20_000)))
    long_stv = "".join(f"{{L{n % 7}[0]}}={n}\nM{n}.k}}={n}\n" for n in range(10_000))
    assert_matches_reference_parser(spark, "FIX", [long_fix])
    assert_matches_reference_parser(
        spark, "TXT", [long_stv, "{M.k}=\n" + long_stv + "{M.k}=1"]
    )


def test_outbound_payload_falls_back_to_raw_when_xml_is_blank(spark):
    rows = [(xml, "raw") for xml in (None, "", " \n", "<x/>")]
    records_df = spark.createDataFrame(rows, "xml_message string, payload string")
    assert_same_rows(
        records_df.select(outbound_payload()), [("raw",)] * 3 + [("<x/>",)]
    )


PARSER_CASES = {
    "number": {
        "-0.5": Decimal("-0.5"),
        "999999999999.999999": Decimal("999999999999.999999"),
        **dict.fromkeys(
            ["1.", ".5", "+1", "1e3", "1\n", "1234567890123", "1.1234567", "\u0663"]
        ),
    },
    "whole_number": {"007": 7, **dict.fromkeys(["-1", "1.0", "1234567890", " 1"])},
    "compact_date": {
        "20240229": date(2024, 2, 29),
        **dict.fromkeys(["20230229", "2024-02-29"]),
    },
    "any_date": {
        **dict.fromkeys(["2024-02-29", "02/29/2024", "20240229"], date(2024, 2, 29)),
        **dict.fromkeys(["29/02/2024", "2024-2-29", "2024-04-31", "00000101"]),
    },
    "fix_time": {
        "20240310-02:30:00": datetime(2024, 3, 10, 2, 30),
        "20240102-09:30:02.00956": datetime(2024, 1, 2, 9, 30, 2, 9560),
        **dict.fromkeys(
            ["20240102-09:30:60", "20240102-24:00:00", "20240102-09:30:02."]
        ),
    },
    "offset_time": {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:00:00-00:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-01T00:00:00+05:45": datetime(2024, 2, 29, 18, 15),
        **dict.fromkeys(["2024-03-01T00:00:00", "2024-02-30T00:00:00Z"]),
        "2024-03-01T00:00:00+0100": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", PARSER_CASES)
def test_value_parsers(spark, reader, ansi):
    cases = {**PARSER_CASES[reader], "": None, None: None}
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = spark.createDataFrame([(text,) for text in cases], "text string")
        parsed_df = input_df.select("text", getattr(values, reader)(F.col("text")))
        assert_same_rows(parsed_df, cases.items())
