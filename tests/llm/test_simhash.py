"""Tests that SimHash near-duplicate groups match a brute-force all-pairs comparison."""

import random

import pytest

from dealtape.llm import simhash
from dealtape.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from dealtape.operators import graphs
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import components


def signed(value):
    return value - (value >> 63 << 64)


def make_edge_case_rows():
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        generate_prose(40_000, 0),
        "ONE",
        "a b c",
        "A  B\nC",
        "a b c d",
        "a b c d e",
    ]
    for seed in range(6):
        original = generate_prose(400, seed)
        texts += [
            original,
            original.upper(),
            *(original[: -20 * i] for i in range(1, 9)),
        ]
    rows = [(50 - n, text) for n, text in enumerate(texts)]
    return [
        *rows,
        rows[-1],
        rows[-1],
        (None, rows[-5][1]),
        (None, "no id"),
        (7, "id twice"),
    ]


def test_groups_match_brute_force(spark):
    groups = brute_force.find_near_duplicates(make_edge_case_rows())
    expected = [
        (doc_id, signed(fingerprint), component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10
    assert_same_rows(
        near_duplicate_groups(documents(spark, make_edge_case_rows(), clashing=True)),
        expected,
    )


@pytest.mark.parametrize(
    ("distance", "tile"), [(4, 512), (4, 5), (3, 5), (1, 5), (0, 5), (7, 40)]
)
def test_edges_preserve_components_for_any_distance_and_tile_size(
    spark, monkeypatch, distance, tile
):
    monkeypatch.setattr(simhash, "TILE_FINGERPRINTS", tile)
    monkeypatch.setattr(simhash, "_PAIRS_AT_ONCE", 10 * tile)
    rng = random.Random(distance)

    def flip_random_bits(value, count, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    seeds = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(120))]
    fingerprints = {
        flip_random_bits(seed, count)
        for seed in seeds
        for count in (0, distance, distance + 1)
    }
    fingerprints |= {flip_random_bits(seeds[2], 5, range(30, 64)) for _ in range(200)}
    fingerprints_df = spark.createDataFrame(
        [(signed(fp),) for fp in fingerprints], "fingerprint bigint"
    )
    actual = components(
        collect_rows(build_fingerprint_edges(fingerprints_df, distance))
    )
    for fp, group in brute_force.find_connected_components(
        fingerprints, distance
    ).items():
        assert actual.get(signed(fp), {signed(fp)}) == set(map(signed, group))


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    cluster = [(1 << a | 1 << b,) for a in range(21) for b in range(a)]
    edges_df = build_fingerprint_edges(
        spark.createDataFrame(cluster, "fingerprint bigint")
    )
    assert len(cluster) - 1 <= edges_df.count() < 5 * len(cluster)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, monkeypatch):
    monkeypatch.setattr(graphs, "PORTION_EDGES", 4)
    docs = documents(spark, make_edge_case_rows(), clashing=True)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    reference_rows = list(brute_force.find_near_duplicates(make_edge_case_rows()))
    groups = brute_force.find_connected_components(
        [fp for _, fp, _ in reference_rows], 4
    )
    min_id_by_group = {groups[fp]: doc_id for _, fp, doc_id in reference_rows}
    assert_same_rows(
        deduped_df.select("doc_id", "label"),
        [(min_id, "own") for min_id in min_id_by_group.values()],
    )


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
