"""Tests for query plan and configuration properties that only matter at cluster scale."""

import base64
import gzip
import json
import re
import subprocess
import sys
import time

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from dealtape import storage
from dealtape.analytics import feeds
from dealtape.functions import payloads, xml
from dealtape.operators import normalize, ordered, search
from dealtape.operators.documents import route_index
from dealtape.operators.frames import skew_safe_join
from dealtape.operators.search import match_searches
from dealtape.plans import messages, records, trades
from dealtape.schemas import TABLE_SCHEMAS
from dealtape.session import session_settings
from dealtape.sinks.outbox import republish_queue
from dealtape.sources.envelopes import decode_json_envelope
from dealtape.sources.tables import read_queue_envelopes, read_table
from tests.support import expected
from tests.support.compare import assert_same_rows
from tests.support.made_up import make_queue_row, make_envelopes_df

DISABLE_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def envelopes(spark, odd):
    return read_queue_envelopes(spark, odd.folder)


@pytest.mark.parametrize(
    "job",
    [
        messages.decompress_payloads,
        messages.fix_fields,
        messages.fix_legs,
        messages.fix_parties,
        messages.fix_tags,
        messages.fix_to_xml,
        messages.fix_validate,
        messages.stv_arrays,
        messages.stv_objects,
        messages.stv_properties,
        messages.stv_to_xml,
        records.normalize_fix,
        records.normalize_stv,
    ],
)
def test_per_message_job_has_no_shuffle_and_one_python_udf(spark, samples, job):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            job(spark, str(samples / "sf0.1")).filter("delivery_id = 5")
        )
    assert "Exchange" not in plan and "EqualTo(delivery_id,5)" in plan
    assert re.findall(r"\w+EvalPython", plan) == ["ArrowEvalPython"]
    assert plan.count("findings(") == 1


def test_feed_and_ingest_ts_filters_are_pushed_down(spark, sample):
    predicate = "feed = 'feed1' AND ingest_ts >= TIMESTAMP_NTZ '2024-03-01 00:00:00'"
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            records.normalize_fix(spark, sample.folder).filter(predicate)
        )
    assert "EqualTo(feed,feed1)" in plan and "GreaterThanOrEqual(ingest_ts," in plan


def test_validation_runs_in_linear_time(spark):
    # Synthetic worst cases: 1 MB of reassigned STV object members, and 80,000 gzip members.
    stv_payload = "".join(
        f"{{O.m{n}}}={value}\n" for value in ("", "1") for n in range(42_000)
    )
    rows = [
        make_queue_row(1, "TXT", stv_payload),
        make_queue_row(2, "TXT", stv_payload + "{O.m7}="),
        make_queue_row(3, "COMP_XML", gzip.compress(b"a") * 80_000),
    ]
    validated_df = normalize.validate(make_envelopes_df(spark, rows)).select(
        "reason", "plain_bytes"
    )
    expected_rows = [
        (None, len(stv_payload)),
        ("stv_null_value", len(stv_payload) + 7),
        (None, 80_000),
    ]
    start_time = time.perf_counter()
    assert_same_rows(validated_df, expected_rows)
    assert time.perf_counter() - start_time < 15


def test_json_envelope_supports_very_large_payloads(spark):
    encoded = base64.b64encode(b"<" * 15_750_000).decode()
    line = json.dumps({"type": "XML", "raw_message": encoded})
    lines_df = spark.createDataFrame(
        [(1, "feed1", line)], TABLE_SCHEMAS["landed_lines"]
    )
    validated_df = normalize.validate(decode_json_envelope(lines_df))
    assert_same_rows(validated_df.select("reason", "plain_bytes"), [(None, 15_750_000)])


def test_sliced_trade_window_does_not_broadcast_properties(spark, odd, monkeypatch):
    monkeypatch.setattr(ordered, "SLICE_ROWS", 1)
    with session_settings(spark, DISABLE_AUTO_BROADCAST):
        changes_df = trades.trade_amendment_changes(spark, odd.folder)
        broadcast_scans = re.findall(
            r"(?s)BroadcastExchange.*?parquet \[(.*?)\]", get_executed_plan(changes_df)
        )
        assert broadcast_scans and all(
            "cuts#" in columns for columns in broadcast_scans
        )
        assert_same_rows(changes_df, expected.trade_amendment_changes(odd))


def test_xml_is_built_once_for_sink_and_pruned_for_index_documents(envelopes):
    records_df = normalize.normalize(envelopes)
    assert (
        get_executed_plan(republish_queue(records_df, None).select("body")).count(
            "<message><data>"
        )
        == 1
    )
    assert "<message>" not in get_executed_plan(route_index(records_df))


def test_feed_outages_prunes_payload_column(envelopes):
    assert "raw_message" not in get_executed_plan(feeds.feed_outages(envelopes))


def test_skew_join_splits_hot_key_against_aggregated_table(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, -1, id) AS key"
    )
    joined_df = skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    low_skew_thresholds = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, {**DISABLE_AUTO_BROADCAST, **low_skew_thresholds}):
        totals_df = joined_df.agg(F.sum("count"), F.max("id"))
        assert totals_df.collect()[0][0] == 30_000**2 + 30_000
        assert "skew=true" in get_executed_plan(totals_df)


def test_saved_search_matching_avoids_broadcast_and_cartesian_joins(
    spark, odd, envelopes
):
    with session_settings(spark, DISABLE_AUTO_BROADCAST):
        conditions_df = read_table(spark, odd.folder, "saved_searches")
        matches_df = match_searches(
            route_index(normalize.normalize(envelopes)), conditions_df
        )
        assert not re.search("Broadcast|Cartesian", get_executed_plan(matches_df))
        actual_df = matches_df.select("search_id", "delivery_id", "id", "ingest_ts")
        assert_same_rows(actual_df, expected.stream_search_alerts(odd))


def test_udfs_unpickle_without_package_on_executors(tmp_path):
    pickled_udfs = cloudpickle.dumps([payloads._inspect_batch, xml._parse_root])
    unpickle_script = "import pickle, sys; sys.modules['dealtape'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_udfs,
        cwd=tmp_path,
        check=True,
    )


def test_temp_path_is_under_session_checkpoint_dir(spark):
    assert storage.new_temp_path(spark, "x").startswith(
        storage.get_checkpoint_dir(spark)
    )


def test_managed_folders_removes_only_directories_created_by_the_run(spark, tmp_path):
    managed_folders = storage.ManagedFolders(spark)
    existing_dir, created_dir, unclaimed_dir = (
        tmp_path / name for name in ("earlier", "made", "unclaimed")
    )
    existing_dir.mkdir()
    for path in (existing_dir, created_dir):
        managed_folders.claim(str(path))
    created_dir.mkdir()
    unclaimed_dir.mkdir()
    managed_folders.remove(str(existing_dir), str(created_dir), str(unclaimed_dir))
    assert set(tmp_path.iterdir()) == {existing_dir, unclaimed_dir}


def test_range_without_common_prefix_is_indexed_by_first_byte(spark):
    rows = [(1, "fix", "id", "range", "A9", "C")]
    conditions_df = spark.createDataFrame(rows, TABLE_SCHEMAS["saved_searches"])
    prefixes_df = search._index_searches_by_prefix(conditions_df).select(
        "length", "prefix"
    )
    assert_same_rows(prefixes_df, [(1, b"A"), (1, b"B"), (1, b"C")])


def test_temp_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda _conf, _key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.new_temp_path(spark, "x")
