"""Iterative graph algorithms: root lookup, descendant aggregation and connected components.

The iteration count is logarithmic in the longest path, the transitive closure is never built, and
every iteration is materialized to shared storage. Skew from high-degree nodes is handled by
adaptive query execution (AQE) for joins and by partial aggregation for sums.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtape.operators import ordered
from dealtape.operators.frames import union_all
from dealtape.session import register_pickle_by_value
from dealtape.storage import materialize

register_pickle_by_value(__name__)

# Joins per iteration. They reuse one shuffle of the lookup table, and each iteration multiplies
# the distance covered by HOPS_PER_ITERATION + 1.
HOPS_PER_ITERATION = 3

# Approximate number of edges that a task holds in memory at a time.
PORTION_EDGES = 1_000_000


def _advance_walks(walks_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add `beyond`: the `lookup_df` row that each walk's `ahead` points to, or null.

    Finished walks use their own node as the join key to avoid skew on null keys.
    """
    targets_df = lookup_df.select(
        F.col("node").alias("target"), F.struct("*").alias("beyond")
    )
    joined_df = walks_df.join(
        targets_df, F.expr("coalesce(ahead, node) = target"), "left"
    )
    return joined_df.withColumn(
        "beyond", F.expr("if(ahead IS NULL, NULL, beyond)")
    ).drop("target")


def find_roots(nodes_df: DataFrame) -> DataFrame:
    """Find the root of each `node` by following `parent` until it is null or an unknown node.

    `nodes_df` has one row per node, with a `label`. Returns `node`, `label`, `root`, `root_label`
    and `depth`. The last three are null if the path leads into a cycle.
    """
    initial_df = nodes_df.selectExpr(
        "node",
        "label",
        "node AS root",
        "label AS root_label",
        "0 AS depth",
        "parent AS ahead",
    )
    is_finished = F.isnull("ahead")
    current_df = materialize(initial_df, "roots")
    horizon = 1
    finished_dfs = []
    while True:
        lookup_df = union_all(current_df, *finished_dfs)
        finished_dfs.append(current_df.filter(is_finished))
        walks_df = current_df.filter(~is_finished)
        for _ in range(HOPS_PER_ITERATION):
            walks_df = _advance_walks(walks_df, lookup_df).selectExpr(
                "node",
                "label",
                "coalesce(beyond.root, root) AS root",
                "if(beyond IS NULL, root_label, beyond.root_label) AS root_label",
                "depth + coalesce(beyond.depth + 1, 0) AS depth",
                "beyond.ahead AS ahead",
            )
        current_df = materialize(walks_df, "roots")
        horizon = horizon * (HOPS_PER_ITERATION + 1)
        (max_depth,) = current_df.filter(is_finished).agg(F.max("depth")).first()
        # Any chain longer than the horizon has a node whose walk finished just within it. If there
        # is no such node, all unfinished walks lead into cycles.
        if (max_depth or 0) < horizon - 2:
            break
    root_columns = (
        F.when(is_finished, F.col(name)).alias(name)
        for name in ("root", "root_label", "depth")
    )
    return union_all(current_df, *finished_dfs).select("node", "label", *root_columns)


def _propagate_totals_to_ancestors(active_df: DataFrame, horizon: int) -> DataFrame:
    """Extend each node's totals from `horizon` levels to HOPS_PER_ITERATION + 1 times as many.

    Each node sends its totals to the ancestors 1, 2, ... HOPS_PER_ITERATION times `horizon` steps
    above it. `least` tracks the minimum node visited, which later serves as the cycle ID.
    """
    growing_df = active_df.filter(F.col("height") == horizon - 1).select(
        "node", "ahead", "least"
    )
    walks_df = active_df.withColumn("receivers", F.array("node"))
    for hop in range(1, HOPS_PER_ITERATION + 1):
        steps_expr = f"beyond.least.steps + {hop * horizon}"
        new_least_expr = (
            f"named_struct('node', beyond.least.node, 'steps', {steps_expr})"
        )
        updated_columns = {
            "receivers": F.expr("array_append(receivers, beyond.node)"),
            "least": F.expr(
                f"if(beyond.least.node < least.node, {new_least_expr}, least)"
            ),
            "ahead": F.col("beyond.ahead"),
        }
        walks_df = (
            _advance_walks(walks_df, growing_df)
            .withColumns(updated_columns)
            .drop("beyond")
        )
    contributions_df = walks_df.select(
        "*", F.posexplode(F.array_compact("receivers")).alias("hop", "receiver")
    )
    passthrough_columns = ("parent", "own_weight", "ahead", "least")
    return contributions_df.groupBy(F.col("receiver").alias("node")).agg(
        *(
            F.expr(f"any_value(if(hop = 0, {name}, NULL), true) AS {name}")
            for name in passthrough_columns
        ),
        F.sum("size").alias("size"),
        F.sum("weight").alias("weight"),
        F.expr(f"max(height + hop * {horizon}L) AS height"),
    )


def _compute_cycle_totals(
    cycle_nodes_df: DataFrame, finished_df: DataFrame
) -> DataFrame:
    """Compute totals for cycle nodes, which descend from each other and share all descendants."""
    subtree_totals_df = (
        finished_df.filter(F.isnotnull("parent"))
        .groupBy(F.col("parent").alias("node"))
        .agg(
            F.sum("size").alias("size"),
            F.sum("weight").alias("weight"),
            F.max("height").alias("height"),
        )
    )
    members_df = cycle_nodes_df.selectExpr(
        "node", "own_weight", "least.node AS loop", "least.steps"
    )
    branches_df = members_df.join(subtree_totals_df, "node", "left").selectExpr(
        "node",
        "own_weight",
        "loop",
        "steps",
        "1 + coalesce(size, 0) AS branch_size",
        "own_weight + coalesce(weight, 0) AS branch_weight",
        "steps + coalesce(height + 1, 0) AS farthest",
    )
    measures = {
        "size": ordered.group_sum("branch_size"),
        "weight": ordered.group_sum("branch_weight"),
        "length": ordered.group_size(),
        "farthest_of_all": ordered.group_max("farthest"),
        "farthest_ahead": ordered.max_before("farthest"),
    }
    # `farthest` is the distance to the cycle's minimum node. A branch that enters the cycle
    # downstream of the current node must wrap around to reach it, so add the cycle length.
    return ordered.with_window_measures(
        branches_df, ["loop"], ["steps"], measures
    ).withColumn(
        "height", F.expr("greatest(farthest_of_all, farthest_ahead + length) - steps")
    )


def aggregate_descendants(nodes_df: DataFrame) -> DataFrame:
    """Aggregate each `node`'s descendants: the other nodes that reach it by following `parent`.

    `nodes_df` has one row per node, with an integer `weight`. Returns `node`, the number of
    `descendants`, their total `weight`, and the distance to the farthest one (`height`).
    """
    initial_df = nodes_df.selectExpr(
        "node",
        "parent",
        "bigint(weight) AS own_weight",
        "parent AS ahead",
        "named_struct('node', node, 'steps', 0L) AS least",
        "1L AS size",
        "bigint(weight) AS weight",
        "0L AS height",
    )
    active_df = initial_df
    horizon = 1
    finished_dfs = []
    while True:
        propagated_df = _propagate_totals_to_ancestors(active_df, horizon)
        horizon = horizon * (HOPS_PER_ITERATION + 1)
        is_growing = F.col("height") == horizon - 1
        current_df = materialize(propagated_df, "descendants")
        max_height, max_cycle_length = current_df.agg(
            F.max(F.when(is_growing, 0).otherwise(F.col("height"))),
            F.max(F.when(is_growing, F.col("least.steps") + 1)),
        ).first()
        # Any tree taller than the horizon has a node whose height converged just within it.
        # Without one, only cycle nodes are still growing, so stop once each cycle is fully covered.
        if not max_cycle_length or (
            max_height < horizon - 2 and max_cycle_length < horizon
        ):
            break
        is_active = is_growing | F.isnotnull("ahead")
        finished_dfs.append(current_df.filter(~is_active))
        active_df = current_df.filter(is_active)

    totals_df = union_all(*finished_dfs, current_df.filter(~is_growing))
    if max_cycle_length:
        totals_df = union_all(
            totals_df, _compute_cycle_totals(current_df.filter(is_growing), totals_df)
        )
    return totals_df.selectExpr(
        "node", "size - 1 AS descendants", "weight - own_weight AS weight", "height"
    )


def find_local_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map nodes 0 to `num_nodes` - 1 to their component's minimum node, given edges (`a`, `b`)."""
    roots = np.arange(num_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += len(batch)
        if num_rows > PORTION_EDGES:
            yield chunk
            chunk, num_rows = [], 0
    if chunk:
        yield chunk


def _contract_to_stars(edges_df: DataFrame) -> DataFrame:
    """Replace each chunk of a partition's edges with star graphs that have the same connectivity.

    This is the contraction's map-side combiner: it shortens every path contained in one chunk.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            endpoints = pa.concat_arrays(
                [batch[column] for column in "ab" for batch in chunk]
            )
            encoded = endpoints.dictionary_encode()
            roots = find_local_components(
                *encoded.indices.to_numpy().reshape(2, -1), len(encoded.dictionary)
            )
            yield pa.record_batch(
                {"a": encoded.dictionary, "b": encoded.dictionary.take(roots)}
            )

    return edges_df.mapInArrow(contract_partition, edges_df.schema).filter("a != b")


def _assign_contraction_labels(edges_df: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` that has an edge a `label`: the nearby node it is contracted into.

    Each node selects its minimum-hash edge and follows selected edges for a few hops, until two
    nodes select each other. Hashing makes even a sorted chain shrink by a constant factor.
    """
    both_directions_expr = "stack(2, a, b, b, a) AS (node, ahead)"
    min_edges_df = (
        edges_df.selectExpr(
            f"xxhash64({seed}, a, b) AS rank", "a AS label", both_directions_expr
        )
        .groupBy("node")
        .agg(F.min(F.struct("rank", "label", "ahead")).alias("edge"))
        .select("node", "edge.label", "edge.ahead")
    )
    walks_df = min_edges_df = materialize(min_edges_df, "picked-edges")
    for _ in range(HOPS_PER_ITERATION):
        walks_df = _advance_walks(walks_df, min_edges_df).select(
            "node", "beyond.label", "beyond.ahead"
        )
    return materialize(walks_df.drop("ahead"), "labels")


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping_df = labels.selectExpr(f"node AS {column}", "label AS new_label")
    joined_df = df.join(mapping_df, column, "left")
    return joined_df.withColumn(column, F.coalesce("new_label", column)).drop(
        "new_label"
    )


def _reduce_edges(edges_df: DataFrame) -> DataFrame:
    """Deduplicate, locally contract and materialize the edges, preserving connectivity."""
    canonical_edges_df = edges_df.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(_contract_to_stars(canonical_edges_df.distinct()), "edges")


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a `label` to each `node` that identifies its connected component.

    Edges (`a`, `b`) are undirected and may pass through IDs that are not in `nodes_df`.
    Neighbouring nodes are contracted, shrinking the graph geometrically, until the remaining edges
    fit in one chunk that a single task can contract to stars.
    """
    remaining_edges_df = _reduce_edges(edges_df)
    label_mappings = []
    while remaining_edges_df.count() > PORTION_EDGES:
        labels = _assign_contraction_labels(
            remaining_edges_df, seed=len(label_mappings)
        )
        remaining_edges_df = _reduce_edges(
            _relabel(_relabel(remaining_edges_df, "a", labels), "b", labels)
        )
        label_mappings.append(labels)

    # Compose the label mappings in reverse order, starting with the last and smallest.
    components_df = materialize(
        _contract_to_stars(remaining_edges_df.coalesce(1)).toDF("node", "label"),
        "labels",
    )
    for mapping_df in reversed(
        [nodes_df.withColumn("label", F.col("node")), *label_mappings]
    ):
        components_df = _relabel(mapping_df, "label", components_df)
    return components_df.select(*nodes_df.columns, "label")
