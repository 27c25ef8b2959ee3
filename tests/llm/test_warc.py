"""Tests for deriving records from synthetic WARC responses and for WARC file round trips."""

import base64
import gzip
import hashlib
import json
import uuid

import pytest
from pyspark.sql import functions as F

from dealtape.llm import warc
from dealtape.llm.__main__ import main
from dealtape.llm.derivatives import derive_records
from dealtape.session import session_settings
from tests.llm.made_up import get_executed_plan
from tests.support.compare import assert_same_rows

PAGE_HTML = (
    '<title>Café  menu</title><meta name="robots" content="all"><base href="/shop/">'
    '<script src="a.js">var x;</script><p>Tea &amp; <a href="cake">cake</a></p><p>Open<br>daily'
)
PAGE_TEXT = "Tea & cake\nOpen\ndaily"
HTML_CONTENT_TYPE = "Content-Type: text/html"


def digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(block, **headers):
    fields = {"WARC-Type": "response", "Content-Length": len(block), **headers}
    header_text = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.0\r\n{header_text}\r\n".encode() + block


def make_response_record(name, body, *http_headers, **headers):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    default_headers = {
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2024-03-01T09:00:00Z",
        "WARC-Target-URI": f"http://example.org/{name}",
        "WARC-Block-Digest": digest(block),
        "WARC-Payload-Digest": digest(body),
    }
    return record(block, **{**default_headers, **headers})


def table(spark, records):
    return spark.createDataFrame([(rec,) for rec in records], "record binary").coalesce(
        2
    )


def get_derived_records(spark, records):
    """Derive and validate records, returning (headers, content) by (response name, WARC type)."""
    derived = {}
    colliding_columns_df = table(spark, records).selectExpr(
        "*", "1 AS head", "1 AS block", "1 AS refers_to"
    )
    for row in derive_records(colliding_columns_df).collect():
        header_bytes, _, block = bytes(row.record).partition(b"\r\n\r\n")
        version, *lines = header_bytes.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and int(headers["Content-Length"]) == len(block)
        assert headers["WARC-Block-Digest"] == row.block_digest == digest(block)
        assert headers.get("WARC-Refers-To") == row.refers_to
        content = json.loads(block) if row.warc_type == "metadata" else block.decode()
        derived[row.refers_to and row.refers_to[10:-1], row.warc_type] = (
            headers,
            content,
        )
    return derived


def test_derived_records_preserve_source_identity_headers_and_digests(spark):
    cookies = ["Set-Cookie: a=1", "Set-Cookie: b=2;\r\n  folded"]
    derived = get_derived_records(
        spark,
        [
            make_response_record(
                "a",
                PAGE_HTML.encode(),
                HTML_CONTENT_TYPE,
                *cookies,
                **{"X-Crawl": "night"},
            )
        ],
    )
    (metadata_headers, metadata), (conversion_headers, text) = (
        derived["a", "metadata"],
        derived["a", "conversion"],
    )
    assert (
        text == PAGE_TEXT
        and metadata_headers["WARC-Concurrent-To"]
        == conversion_headers["WARC-Record-ID"]
    )
    assert metadata_headers["WARC-Record-ID"] != conversion_headers["WARC-Record-ID"]
    for headers in (metadata_headers, conversion_headers):
        assert headers["WARC-Target-URI"] == "http://example.org/a"
        assert headers["WARC-Date"] == "2024-03-01T09:00:00Z"
        assert headers["Source-Payload-Digest"] == metadata["payload_digest"]
    assert metadata["payload_digest"] == digest(PAGE_HTML.encode())
    assert {"name": "X-Crawl", "value": "night"} in metadata["warc_headers"]
    values = [header["value"] for header in metadata["http_headers"]]
    assert values == ["text/html", "a=1", "b=2; folded"]
    assert (metadata["http_status"], metadata["intact"]) == (200, True)
    assert metadata["title"] == "Café menu"
    assert metadata["base"] == "http://example.org/shop/"
    assert [link["url"] for link in metadata["links"]] == ["a.js", "cake"]
    assert metadata["metas"] == [{"name": "robots", "content": "all"}]


def test_decodes_payloads_according_to_http_headers(spark):
    compressed = gzip.compress(PAGE_HTML.encode())
    chunks = b"".join(
        b"%x\r\n%s\r\n" % (len(x), x) for x in (compressed[:20], compressed[20:], b"")
    )
    gzip_header = "Content-Encoding: gzip"
    cases = {
        "chunked": (
            chunks,
            [HTML_CONTENT_TYPE, "transfer-encoding: Chunked", gzip_header],
            PAGE_TEXT,
        ),
        "header": (
            "é".encode("latin-1"),
            [f"{HTML_CONTENT_TYPE}; charset=ISO-8859-1"],
            "é",
        ),
        "superset": (
            "“é”".encode("cp1252"),
            [f"{HTML_CONTENT_TYPE}; charset=latin1"],
            "“é”",
        ),
        "members": (
            compressed + gzip.compress(b"<p>More"),
            [HTML_CONTENT_TYPE, gzip_header],
            f"{PAGE_TEXT}\nMore",
        ),
        "cut member": (
            compressed + compressed[:30],
            [HTML_CONTENT_TYPE, gzip_header],
            None,
        ),
        "inflated already": (
            PAGE_HTML.encode(),
            [HTML_CONTENT_TYPE, gzip_header],
            PAGE_TEXT,
        ),
        "other coding": (
            b"\x1b\xff\x00",
            [HTML_CONTENT_TYPE, "Content-Encoding: br"],
            None,
        ),
        "trailing bytes": (
            compressed + b"\r\n",
            [HTML_CONTENT_TYPE, gzip_header],
            PAGE_TEXT,
        ),
        "cut chunk": (
            b"2\r\nab\r\n9\r\ncd",
            [HTML_CONTENT_TYPE, "Transfer-Encoding: chunked"],
            "abcd",
        ),
        "never closed": (
            b"<svg><title>icon</svg><p>after",
            [HTML_CONTENT_TYPE],
            "after",
        ),
        "meta": ("<meta charset=koi8-r>да".encode("koi8-r"), [HTML_CONTENT_TYPE], "да"),
        "mark": ("é".encode("utf-16"), [HTML_CONTENT_TYPE], "é"),
        "unknown": (b"a\xff", [f"{HTML_CONTENT_TYPE}; charset=nonsense"], "a\ufffd"),
        "plain": (b"a <b>\r\n\r\nc", ["Content-Type: text/plain"], "a <b>\r\n\r\nc"),
        "empty": (b"", [], ""),
        "long": (
            b"<p>word</p>" * 100_000,
            [HTML_CONTENT_TYPE],
            "\n".join(["word"] * 100_000),
        ),
        "image": (b"\x89PNG\xff", ["Content-Type: image/png"], None),
        "cut": (compressed[:30], [HTML_CONTENT_TYPE, gzip_header], None),
    }
    derived = get_derived_records(
        spark,
        [
            make_response_record(name, body, *http_headers)
            for name, (body, http_headers, _) in cases.items()
        ],
    )
    texts = {name: derived.get((name, "conversion"), (None, None))[1] for name in cases}
    assert texts == {name: text for name, (_, _, text) in cases.items()}
    assert all(derived[name, "metadata"][1]["intact"] for name in cases)
    problems = [
        derived[name, "metadata"][1].get("problem")
        for name in ("empty", "image", "cut")
    ]
    assert problems == [None, "not_text", "undecodable"]


def test_accepts_bare_lf_line_endings_in_http_headers(spark):
    body = "first\n\nsecond\r\n\r\nthird"
    endings = {
        "lf": "\n\n",
        "crlf": "\r\n\r\n",
        "lf last": "\r\n\n",
        "lf first": "\n\r\n",
    }
    header_text = "HTTP/1.0 200 OK\nContent-Type: text/plain"
    records = [
        record(
            f"{header_text}{ending}{body}".encode(),
            **{"WARC-Record-ID": f"<urn:test:{name}>"},
        )
        for name, ending in endings.items()
    ]
    derived = get_derived_records(spark, records)
    for name in endings:
        metadata = derived[name, "metadata"][1]
        assert derived[name, "conversion"][1] == body
        assert metadata["payload_digest"] == digest(body.encode())
        assert metadata["http_headers"] == [
            {"name": "Content-Type", "value": "text/plain"}
        ]


def test_handles_malformed_duplicate_and_empty_input(spark):
    valid_record = make_response_record("a", b"text", HTML_CONTENT_TYPE)
    records = [
        None,
        b"",
        b"no record\nWARC-Type: response",
        record(b"GET / HTTP/1.1", **{"WARC-Type": "request"}),
        record(b"no ids"),
        make_response_record("cut", b"some text", HTML_CONTENT_TYPE)[:-5],
        make_response_record(
            "changed",
            b"text",
            HTML_CONTENT_TYPE,
            **{"WARC-Payload-Digest": digest(b"other")},
        ),
        make_response_record(
            "sha256", b"text", HTML_CONTENT_TYPE, **{"WARC-Payload-Digest": "sha256:00"}
        ),
    ]
    derived = get_derived_records(spark, records)
    metadata = {
        name: content
        for (name, warc_type), (_, content) in derived.items()
        if warc_type == "metadata"
    }
    intact = {name: content["intact"] for name, content in metadata.items()}
    assert intact == {None: True, "cut": False, "changed": False, "sha256": True}
    assert metadata["changed"]["payload_digest"] == digest(b"other")
    assert metadata[None]["payload_digest"] == digest(b"no ids")
    assert derived["cut", "conversion"][1] == "some"

    duplicates_df = derive_records(table(spark, [valid_record, valid_record]))
    assert (duplicates_df.count(), duplicates_df.distinct().count()) == (4, 2)
    assert (
        "Exchange" not in get_executed_plan(duplicates_df)
        and get_executed_plan(duplicates_df).count("read_payloads(") == 1
    )
    assert derive_records(table(spark, [])).isEmpty()


def test_record_ids_are_name_based_uuids(spark):
    actual_df = spark.range(40).select(warc.make_record_id(F.col("id").cast("string")))
    expected = [(f"<{uuid.uuid5(uuid.NAMESPACE_URL, str(n)).urn}>",) for n in range(40)]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_write_read_round_trip_preserves_records(spark, tmp_path, compression):
    nested_record = make_response_record("inner", b"x") + b"\r\n\r\n"
    bodies = [
        bytes(range(256)),
        b"",
        b"ends in a blank line\r\n\r\n",
        nested_record * 3,
        PAGE_HTML.encode(),
    ]
    records = [make_response_record(str(n), body) for n, body in enumerate(bodies * 2)]
    warc.write_warc(table(spark, records), str(tmp_path / "warc"), compression)
    assert_same_rows(
        warc.read_warc(spark, str(tmp_path / "warc")), [(rec,) for rec in records]
    )


def test_cli_derives_one_archive_per_warc_type(spark, tmp_path):
    records_df = table(
        spark,
        [
            make_response_record(str(n), PAGE_HTML.encode() * n, HTML_CONTENT_TYPE)
            for n in range(5)
        ]
        + [None],
    )
    warc.write_warc(records_df, f"{tmp_path}/crawl")
    main(["derive_archives", f"{tmp_path}/crawl", f"{tmp_path}/derived"])
    expected = derive_records(records_df).collect()
    for warc_type in ("metadata", "conversion"):
        written_df = warc.read_warc(spark, f"{tmp_path}/derived/warc_type={warc_type}")
        assert written_df.count() == 5
        assert_same_rows(
            written_df,
            [(row.record,) for row in expected if row.warc_type == warc_type],
        )


def test_reads_external_files_by_split_or_gzip_member(spark, tmp_path):
    records = [
        make_response_record(str(n), PAGE_HTML.encode() * n, HTML_CONTENT_TYPE)
        for n in range(30)
    ]
    records[7] = records[7][:-700]
    terminated_records = [rec + b"\r\n\r\n" for rec in records]
    (tmp_path / "a.warc").write_bytes(b"".join(terminated_records))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, terminated_records))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        actual_df = warc.read_warc(spark, str(tmp_path))
        assert actual_df.rdd.getNumPartitions() > 3
        assert_same_rows(actual_df, [(rec,) for rec in records * 2])
