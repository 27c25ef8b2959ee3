"""Compare the generic operators with native window functions and pure Python on skewed data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dealtape.operators import graphs, ordered, pairs
from dealtape.session import session_settings
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import components, group_by, walk_ancestors
from tests.support.made_up import START_TIME
from tests.support.threads import side_by_side


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame: about 1/3 hot key, 1/3 null key, with nullable values."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", None, f"cold{rng.randrange(200)}"]),
            rng.choice(["", "a", "é", "\U0001f4c8"]),
            row_id,
            rng.choice([None, rng.randrange(-50, 50)]) if row_id > 600 else None,
        )
        for row_id in range(1500)
    ]
    return spark.createDataFrame(rows, "key string, major string, minor int, value int")


@pytest.mark.parametrize(
    ("slice_rows", "max_cuts"), [(10, 1000), (1, 16), (10_000, 1000)]
)
def test_sliced_window_matches_native_window(
    lopsided, monkeypatch, slice_rows, max_cuts
):
    monkeypatch.setattr(ordered, "SLICE_ROWS", slice_rows)
    monkeypatch.setattr(ordered, "MAX_CUTS", max_cuts)
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("major", "minor")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "place": (ordered.row_number(), F.row_number().over(ordered_window)),
        "size": (ordered.group_size(), F.count("*").over(key_window)),
        "sum": (ordered.running_sum("value"), F.sum("value").over(ordered_window)),
        "max": (ordered.running_max("value"), F.max("value").over(ordered_window)),
        "max_before": (
            ordered.max_before("value"),
            F.max("value").over(preceding_window),
        ),
        "group_sum": (ordered.group_sum("value"), F.sum("value").over(key_window)),
        "group_max": (ordered.group_max("value"), F.max("value").over(key_window)),
        "previous": (
            ordered.previous_row("value"),
            F.lag(F.struct("value")).over(ordered_window),
        ),
        "next": (
            ordered.next_row("value"),
            F.lead(F.struct("value")).over(ordered_window),
        ),
    }
    measures = {name: measure for name, (measure, _) in cases.items()}
    actual_df = ordered.with_window_measures(
        lopsided, ["key"], ["major", "minor"], measures
    )
    expected_df = lopsided.withColumns(
        {name: native_expr for name, (_, native_expr) in cases.items()}
    )

    def to_json_rows(df):
        return df.select(F.to_json(F.struct("*")))

    assert_same_rows(to_json_rows(actual_df), collect_rows(to_json_rows(expected_df)))
    assert ("slice" in actual_df._jdf.queryExecution().analyzed().toString()) == (
        slice_rows < 10_000
    )


@pytest.mark.parametrize("tile_rows", [7, 1000])
def test_pairs_within_interval_match_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(pairs, "TILE_ROWS", tile_rows)
    rng = random.Random(5)
    offsets = [0, 0, 0, 1, 299, 300, 301, 599, 600, 900]
    rows = [(f"{n:03}", rng.choice("aab"), rng.choice(offsets)) for n in range(120)]
    events = [
        (row_id, key, START_TIME + timedelta(seconds=offset))
        for row_id, key, offset in rows
    ]
    events_df = spark.createDataFrame(events, "id string, key string, at timestamp_ntz")
    expected_rows = [
        (a[0], b[0], a[1], abs(a[2] - b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and abs(a[2] - b[2]) <= 300
    ]
    assert_same_rows(
        pairs.find_pairs_within_interval(events_df, "id", ["key"], "at", 300),
        expected_rows,
    )


def chain(prefix, length, head_parent):
    """Return a child-to-parent map for a chain of nodes whose first node has `head_parent`."""
    return {
        f"{prefix}{n}": f"{prefix}{n - 1}" if n else head_parent for n in range(length)
    }


def make_tangled_graph():
    rng = random.Random(11)
    return {
        **{f"r{n}": f"r{rng.randrange(155)}" for n in range(150)},
        **{f"spoke{n}": "ring5" for n in range(100)},
        **chain("ring", 70, "ring69"),
        **chain("tail", 90, "ring33"),
        **chain("stub", 3, "ring1"),
        **chain("self", 2, "self0"),
        **chain("long", 300, None),
    }


PARENT_GRAPHS = {
    "tangle": make_tangled_graph(),
    "nothing": {},
    "only a ring": chain("a", 16, "a15"),
    **{f"chain of {n}": chain("a", n, None) for n in (3, 4, 5, 16, 17)},
    **{f"cut chain of {n}": chain("a", n, "missing") for n in (3, 4, 5, 16)},
}


@pytest.mark.parametrize("family", PARENT_GRAPHS)
@side_by_side
def test_roots_and_descendants_match_brute_force_traversal(request, spark, family):
    parents = PARENT_GRAPHS[family]
    rows = [(node, parent, node.upper(), len(node)) for node, parent in parents.items()]
    nodes_df = spark.createDataFrame(
        rows, "node string, parent string, label string, weight int"
    )
    expected_roots = []
    descendants = defaultdict(list)
    for node in parents:
        path, has_cycle = walk_ancestors(node, parents)
        root_fields = (
            (None, None, None)
            if has_cycle
            else (path[-1], path[-1].upper(), len(path) - 1)
        )
        expected_roots.append((node, node.upper(), *root_fields))
        for depth, ancestor in enumerate(path[1:], 1):
            descendants[ancestor].append((depth, len(node)))
    expected_totals = [
        (
            node,
            len(descendants[node]),
            sum(w for _, w in descendants[node]),
            max(descendants[node], default=[0])[0],
        )
        for node in parents
    ]
    assert_same_rows(graphs.find_roots(nodes_df), expected_roots)
    assert_same_rows(graphs.aggregate_descendants(nodes_df), expected_totals)


@pytest.mark.parametrize("edges_per_task", [3, 10_000])
def test_connected_components_with_long_path_hub_and_isolated_nodes(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(graphs, "PORTION_EDGES", edges_per_task)
    rng = random.Random(13)
    edges = [(f"p{n:04}", f"p{n + 1:04}") for n in range(400)]
    edges += [(f"s{n}", "hub") for n in range(300)] * 2 + [("loner", "loner")]
    edges += [(f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(110)]
    nodes = ({node for edge in edges for node in edge} | {"unlinked"}) - {
        "hub",
        "p0200",
    }
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node string")
    edges_df = spark.createDataFrame(edges, "a string, b string")
    arrow_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_task)
    }
    with session_settings(spark, arrow_batch_conf):
        rows_by_component = group_by(
            collect_rows(graphs.connected_components(nodes_df, edges_df)),
            lambda row: row[1],
        )
    actual_components = Counter(
        tuple(sorted(node for node, _ in group)) for group in rows_by_component.values()
    )
    component_by_node = components(edges)
    assert actual_components == Counter(
        {tuple(sorted(component_by_node.get(node, {node}) & nodes)) for node in nodes}
    )
