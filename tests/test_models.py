"""Tests for the models on held-out data."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealtape.models import formats, outcomes, senders, volume
from dealtape.plans import models
from dealtape.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import group_by
from tests.support.made_up import (
    START_TIME,
    make_queue_row,
    make_envelopes_df,
    fix,
    stv,
)

TRAIN_CUTOFF = models.TRAIN_BEFORE


def area_under_curve(rows):
    labelled = [(label, score) for _, label, score in rows if label is not None]
    positives, negatives = (
        np.array([s for label, s in labelled if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_fill_and_review_models_meet_auc_thresholds_on_held_out_rows(spark, samples):
    input_dir = str(samples / "sf0.1")
    assert (
        area_under_curve(collect_rows(models.predict_order_fill(spark, input_dir)))
        >= 0.72
    )
    assert (
        area_under_curve(collect_rows(models.predict_trade_review(spark, input_dir)))
        >= 0.75
    )


def test_all_held_out_orders_are_labelled_and_scored(spark, odd):
    filled_order_ids = {m.tag(37) for m in odd.fix("8") if m.tag(150) == "F"} - {""}
    filled_client_order_ids = {
        m.tag(11) for m in odd.fix("8") if m.tag(37) in filled_order_ids
    }
    orders = odd.first_per(11, "D")
    expected_rows = [
        (key, key in filled_client_order_ids, True)
        for key, m in orders.items()
        if m.day >= TRAIN_CUTOFF
    ]
    scored_df = models.predict_order_fill(spark, odd.folder)
    assert_same_rows(
        scored_df.withColumn("probability", F.col("probability").between(0, 1)),
        expected_rows,
    )


def test_all_held_out_or_unlabelled_bookings_are_scored(spark, odd):
    labels = {"true": True, "false": False}
    expected_rows = [
        (guid, labels.get(m.field("NeedsReview")), True)
        for guid, m in odd.bookings.items()
        if m.day >= TRAIN_CUTOFF or m.field("NeedsReview") not in labels
    ]
    scored_df = models.predict_trade_review(spark, odd.folder)
    assert_same_rows(
        scored_df.withColumn("probability", F.col("probability").between(0, 1)),
        expected_rows,
    )


def test_single_class_training_data_predicts_smoothed_prior(spark):
    rows = [
        make_queue_row(1, "TXT", stv(NeedsReview="false"), "a"),
        make_queue_row(2, "TXT", stv(X=1), "b"),
    ]
    scored_df = outcomes.predict_trade_review(
        make_envelopes_df(spark, rows), TRAIN_CUTOFF
    )
    assert_same_rows(scored_df, [("b", None, 1 / 3)])


def test_detects_format_regardless_of_declared_type(spark, sample):
    rows = collect_rows(models.detect_mistyped_payloads(spark, sample.folder))
    predictions = {row[0]: row[1:] for row in rows}
    held_out = [
        m
        for m in sample.queue
        if m.day >= TRAIN_CUTOFF and m.format and m.payload is not None
    ]
    assert sorted(row[:2] for row in rows) == sorted(
        (m.delivery_id, m.format) for m in held_out
    )
    assert any(is_suspect for _, _, is_suspect in predictions.values())
    for prefix, expected_format in {"8=FIX": "FIX", "{": "STV", "<": "XML"}.items():
        is_correct = [
            predictions[m.delivery_id][1] == expected_format
            for m in held_out
            if m.payload.startswith(prefix)
        ]
        assert np.mean(is_correct) >= 0.95


def test_format_missing_from_training_data_does_not_shift_labels(spark):
    payloads = [
        ("TXT", stv(A=1, B=2)),
        ("XML", "<a><b/></a>"),
        ("XML", stv(C=3)),
        ("TXT", ""),
    ]
    rows = [
        make_queue_row(n, *p, at=START_TIME.replace(day=1 + 9 * n))
        for n, p in enumerate(payloads)
    ]
    predictions_df = formats.detect_mistyped_payloads(
        make_envelopes_df(spark, rows), TRAIN_CUTOFF
    )
    predicted_formats = dict(
        collect_rows(predictions_df.select("delivery_id", "predicted_format"))
    )
    assert predicted_formats.keys() == {2, 3} and predicted_formats[2] == "STV"


def test_senders_are_assigned_to_nearest_centroid(spark, sample):
    profiles = {}
    for sender, messages in group_by(sample.fix(), lambda m: m.tag(49)).items():
        counts = [
            sum(m.tag(35) == msg_type for m in messages)
            for msg_type in senders.PROFILED_TYPES
        ]
        profiles[sender] = np.array([*counts, len(messages) - sum(counts)]) / len(
            messages
        )
    profiles.pop("", None)
    assignments = collect_rows(models.cluster_senders(spark, sample.folder))
    assert sorted(row[0] for row in assignments) == sorted(profiles)
    centroids = {
        cluster: np.mean([profiles[row[0]] for row in members], axis=0)
        for cluster, members in group_by(assignments, lambda row: row[2]).items()
    }
    assert centroids.keys() <= {0, 1, 2, 3}
    for sender, _, cluster, distance in assignments:
        assert distance == pytest.approx(
            math.dist(profiles[sender], centroids[cluster]), abs=1e-9
        )
        assert (
            distance
            <= min(
                math.dist(profiles[sender], centroid) for centroid in centroids.values()
            )
            + 1e-9
        )
    total_sum_of_squares = np.var(list(profiles.values()), axis=0).sum() * len(profiles)
    assert sum(row[3] ** 2 for row in assignments) <= 0.6 * total_sum_of_squares


@pytest.mark.parametrize("types", ["D", "DDD", "DDR", "DRS", "DDRS8"])
def test_clustering_handles_few_distinct_sender_profiles(spark, types):
    rows = [
        make_queue_row(n, "FIX", fix(msg_type, (49, f"DESK{n}")))
        for n, msg_type in enumerate(types)
    ]
    assignments = collect_rows(senders.cluster_senders(make_envelopes_df(spark, rows)))
    assert len({row[2] for row in assignments}) == len(set(types))
    assert [row[3] for row in assignments] == [0] * len(types)


@pytest.mark.parametrize(("scale", "bound"), [("sf0.01", 0.95), ("sf0.1", 0.65)])
def test_forecast_beats_mean_baseline_without_data_leakage(
    spark, samples, scale, bound
):
    messages_df = read_table(spark, str(samples / scale), "queue_messages")
    arrivals = collect_rows(messages_df.select("feed", "ingest_ts"))
    hourly_counts = Counter(
        (feed, datetime(*ts.timetuple()[:4])) for feed, ts in arrivals
    )
    train_counts = Counter(
        feed for feed, ts in arrivals if models.TRAIN_FROM <= ts.date() < TRAIN_CUTOFF
    )
    forecasts = collect_rows(
        volume.forecast_feed_volume(messages_df, models.TRAIN_FROM, TRAIN_CUTOFF)
    )

    hours = [
        datetime(*TRAIN_CUTOFF.timetuple()[:3]) + timedelta(hours=n) for n in range(168)
    ]
    expected_rows = [
        (feed, hour, hourly_counts[feed, hour])
        for feed in train_counts
        for hour in hours
    ]
    assert sorted(row[:3] for row in forecasts) == sorted(expected_rows)
    total_abs_error = sum(
        abs(actual - forecast) for _, _, actual, forecast in forecasts
    )
    assert total_abs_error <= bound * sum(
        abs(actual - train_counts[feed] / 504) for feed, _, actual, _ in forecasts
    )

    train_only_forecast_df = volume.forecast_feed_volume(
        messages_df.filter(F.to_date("ingest_ts") < TRAIN_CUTOFF),
        models.TRAIN_FROM,
        TRAIN_CUTOFF,
    )
    assert_same_rows(
        train_only_forecast_df.drop("actual"),
        [(feed, hour, value) for feed, hour, _, value in forecasts],
    )


def test_injected_anomalies_rank_highest_with_expected_reason(spark):
    def make_order(delivery_id, symbol="ABC", hour=9, size=1000, price=100):
        fields = (49, "DESK"), (52, f"20240301-{hour:02}:00:00"), (55, symbol)
        return make_queue_row(
            delivery_id, "FIX", fix("D", *fields, (38, size), (44, price))
        )

    normal_orders = [
        make_order(n, size=900 + 5 * n, price=100 + n % 3 / 10) for n in range(60)
    ]
    anomalies = [
        make_order(60, "XYZ"),
        make_order(61, hour=3),
        make_order(62, size=10**7),
        make_order(63, price=150),
    ]
    invalid_orders = [make_order(65, size="many", price=-1)]
    logons = [
        make_queue_row(
            delivery_id, "FIX", fix("A", (49, sender), (52, f"20240301-{hour}:00:00"))
        )
        for delivery_id, sender, hour in (
            (64, "DESK", "02"),
            (66, "DESK", "09"),
            (67, "NEW", "02"),
        )
    ]
    messages_df = make_envelopes_df(
        spark, normal_orders + anomalies + invalid_orders + logons
    )
    ranked_df = senders.rank_within_days(senders.score_unusual_messages(messages_df))
    assert_same_rows(ranked_df.select("place"), [(rank,) for rank in range(1, 69)])
    assert_same_rows(
        ranked_df.filter("delivery_id > 65").select("score"), [(0.0,), (0.0,)]
    )
    top_df = ranked_df.filter("place <= 5").select("day", "delivery_id", "main_reason")
    expected_reasons = enumerate(("instrument", "hour", "size", "price", "hour"), 60)
    assert_same_rows(
        top_df, [(date(2024, 3, 1), *reason) for reason in expected_reasons]
    )


def test_all_fix_messages_with_sender_are_ranked(spark, sample):
    ranked_df = models.score_unusual_messages(spark, sample.folder).filter("score >= 0")
    expected_rows = [(m.delivery_id,) for m in sample.fix() if m.tag(49)]
    assert_same_rows(ranked_df.select("delivery_id"), expected_rows)
