"""Test that approximate results stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from dealtape.analytics.sketches import ArchiveBloomFilter
from dealtape.plans import feeds, stores
from tests.support.compare import collect_rows
from tests.support.expected import MICROSECOND, group_by


@pytest.fixture(params=["odd", "sample"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_ids_within_five_percent(spark, tables):
    guids = defaultdict(list)
    for m in tables.queue:
        if m.guid is not None:
            week_start = m.day - timedelta(m.day.weekday())
            for period in (
                ("day", m.feed, m.day),
                ("week", m.feed, week_start),
                ("total", None, None),
            ):
                guids[period].append(m.guid)
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(feeds.approx_distinct_ids(spark, tables.folder))
    }
    assert actual.keys() == guids.keys()
    for period, (message_count, estimate) in actual.items():
        assert message_count == len(guids[period])
        assert estimate == pytest.approx(len(set(guids[period])), rel=0.05)


def test_latency_quantile_rank_error_within_half_percent(spark, tables):
    groups = group_by((m for m in tables.fix() if m.sent), lambda m: (m.feed, m.day))
    actual = collect_rows(feeds.approx_latency_quantiles(spark, tables.folder))
    assert {row[:2] for row in actual} == groups.keys()
    for feed, day, message_count, min_latency, *estimates, max_latency in actual:
        latencies = sorted(
            (m.ingest_ts - m.sent) // MICROSECOND for m in groups[feed, day]
        )
        assert (message_count, min_latency, max_latency) == (
            len(latencies),
            latencies[0],
            latencies[-1],
        )
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * message_count), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * message_count) + 1, message_count
            )
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]


def test_frequent_values_include_all_heavy_hitters_and_no_rare_values(spark, tables):
    message_count = len(tables.fix())
    exact_counts = Counter(field for m in tables.fix() for field in set(m.fields))
    actual = {
        row[:2]: row[2]
        for row in collect_rows(feeds.approx_frequent_values(spark, tables.folder))
    }
    assert {
        field for field, count in exact_counts.items() if count >= 0.01 * message_count
    } <= actual.keys()
    for field, estimate in actual.items():
        assert exact_counts[field] >= 0.0075 * message_count
        assert 0 <= exact_counts[field] - estimate <= 0.0025 * message_count


def test_archive_membership_has_no_false_negatives(spark, tables):
    exact_df = stores.fetch_originals(spark, tables.folder).select(
        "stream_name", "doc_id", "found"
    )
    is_archived = {row[:2]: row[2] for row in collect_rows(exact_df.dropna())}
    actual = collect_rows(stores.approx_archive_membership(spark, tables.folder))
    assert sorted(row[:2] for row in actual) == sorted(is_archived)
    assert all(
        might_contain for *key, might_contain in actual if is_archived[tuple(key)]
    )


def test_bloom_filter_false_positive_rate_below_one_percent(spark, tmp_path):
    ids_df = spark.range(40_000).select(
        F.lit("FIX").alias("stream"), F.col("id").cast("string")
    )
    ArchiveBloomFilter(spark, str(tmp_path / "filter")).build(
        ids_df.filter("int(id) < 20000"), 20_000
    )
    result_df = ArchiveBloomFilter(spark, str(tmp_path / "filter")).ask(
        ids_df.toDF("stream_name", "doc_id")
    )
    positives = Counter(
        int(doc_id) < 20_000 for _, doc_id, is_hit in collect_rows(result_df) if is_hit
    )
    assert positives[True] == 20_000
    assert positives[False] < 0.01 * 20_000
