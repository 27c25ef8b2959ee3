"""Test that the CLI runs each job with the given options."""

import pyarrow.parquet as pq
import pytest

from dealtape.cli import main
from dealtape.sinks.outputs import Outputs
from tests.support import expected


def count(path):
    return pq.read_table(path, columns=["delivery_id"]).num_rows


def test_ingest_writes_selected_paths_to_enabled_sinks(spark, odd, tmp_path):
    source, routes = (
        f"{odd.folder}/{name}.parquet" for name in ("queue_messages", "feed_routes")
    )
    flags = ["--paths", "2", "--archive", "--no-index", "--no-republish", "--no-tables"]
    main(
        [
            "ingest",
            "--source",
            source,
            "--routes",
            routes,
            "--output",
            str(tmp_path),
            *flags,
        ]
    )
    output_dirs = {path.name for path in tmp_path.iterdir()}
    assert output_dirs == {"archive", "rejects", "receipts", "progress"}
    assert count(tmp_path / "archive") == sum(
        m.feed in ("feed1", "feed2") for m in odd.accepted
    )


def test_single_day_backfill_and_replay(spark, odd, tmp_path):
    output_args = ["--output", str(tmp_path), "--no-index", "--no-republish"]
    main(["backfill", odd.folder, "--day", "2024-03-07", *output_args])
    day_messages = [m for m in odd.queue + odd.topic if str(m.day) == "2024-03-07"]
    assert count(tmp_path / "rejects") == sum(bool(m.reason) for m in day_messages)
    main(["replay", *output_args])
    reject_count = Outputs(spark, str(tmp_path)).read("rejects").count()
    assert reject_count + count(tmp_path / "tables") == len(day_messages)


def test_run_saves_job_result(spark, odd, tmp_path):
    main(["run", "fix_legs", odd.folder, "--save", str(tmp_path / "legs")])
    assert count(tmp_path / "legs") == len(list(expected.fix_legs(odd)))


def test_ingest_writes_map_messages_to_all_sinks_and_republishes_to_topic(
    spark, odd, tmp_path
):
    source_args = ["--source", f"{odd.folder}/map_messages.parquet", "--decoder", "map"]
    main(
        [
            "ingest",
            *source_args,
            "--output",
            str(tmp_path),
            "--archive",
            "--republish-to",
            "topic",
        ]
    )
    valid_count = sum(
        row[6] for row in expected.ingest_mixed_envelopes(odd) if row[0] == "map"
    )
    assert {
        count(tmp_path / sink) for sink in ("tables", "archive", "index", "topic")
    } == {valid_count}


def test_run_persists_monitor_state_in_output_dir(spark, odd, tmp_path):
    streaming_args = ["--output", str(tmp_path), "--files-per-batch", "1"]
    main(["run", "stream_ingest_rates", odd.folder, *streaming_args])
    assert {path.name for path in tmp_path.iterdir()} == {"rates", "progress"}
    with pytest.raises(SystemExit, match="fix_legs takes no output or pace"):
        main(
            [
                "run",
                "fix_legs",
                odd.folder,
                "--output",
                str(tmp_path),
                "--every-seconds",
                "5",
            ]
        )


def test_service_output_is_searchable(spark, odd, tmp_path):
    output_root = str(tmp_path / "root")
    results_path = tmp_path / "found"
    main(
        [
            "service",
            "--source",
            f"{odd.folder}/queue_messages.parquet",
            "--output",
            output_root,
        ]
    )
    main(
        [
            "search",
            output_root,
            "tag35:D",
            "--day",
            "2024-03-01",
            "--save",
            str(results_path),
        ]
    )
    order_count = sum(str(m.day) == "2024-03-01" for m in odd.fix("D"))
    assert (
        set(pq.read_table(results_path)["total_hits"].to_pylist())
        == {order_count}
        != {0}
    )
