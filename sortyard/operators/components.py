"""Connected components of a graph stored as an edge list."""

import sys
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.operators.skew import materialize_if_shuffled, lookup_join
from sortyard.operators.staging import Measured, stage
from sortyard.settings import MAX_EDGES_PER_TASK

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_component_id(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a ``component`` ID that rows share if and only if their ``node`` values are connected.

    ``edges_df`` has two bigint columns, ``a`` and ``b``. Uses randomised contraction
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020), which takes a
    logarithmic number of steps even on a long path graph.
    """
    labels = _compute_components(edges_df, step=0)
    return materialize_if_shuffled(
        _apply_labels(df, labels, "node", "component"), labels
    )


def connected_components(edges_df: DataFrame) -> Measured:
    """Set each ``node``'s ``label`` to the minimum node in its component, ignoring self-loops."""
    labels = _compute_components(edges_df, step=0)
    if labels.metrics.get("are_smallest"):
        return labels
    min_nodes = stage(labels.rows.groupBy("label").agg(F.min("node").alias("least")))
    return stage(
        lookup_join(labels.rows, min_nodes, ["label"]).selectExpr(
            "node", "least AS label"
        )
    )


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add the ``src``-``dst`` edges to an in-memory union-find, using hooking and pointer jumping.

    ``roots`` and the result map each node index to the minimum index in its component.
    """
    roots = roots.copy()
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _compute_components(edges_df: DataFrame, step: int) -> Measured:
    """Return a component ``label`` for each ``node`` that has an edge to another node."""
    unique_edges = stage(
        edges_df.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    if unique_edges.n_rows <= MAX_EDGES_PER_TASK.of(edges_df.sparkSession):
        labels = stage(
            unique_edges.rows.coalesce(1).mapInArrow(
                _label_components_locally, "node bigint, label bigint"
            )
        )
        return replace(labels, metrics={"are_smallest": True})
    leaders = stage(_elect_leaders(unique_edges.rows, step))
    contracted_df = _apply_labels(
        _apply_labels(unique_edges.rows, leaders, "a", "new_a"), leaders, "b", "new_b"
    )
    leader_labels = _compute_components(
        contracted_df.selectExpr("new_a AS a", "new_b AS b"), step + 1
    )
    node_leaders_df = leaders.rows.withColumnRenamed("label", "leader")
    return stage(
        _apply_labels(node_leaders_df, leader_labels, "leader", "label").select(
            "node", "label"
        )
    )


def _elect_leaders(edges_df: DataFrame, step: int) -> DataFrame:
    """Label each node with itself or a neighbour, whichever has the lowest ``step``-seeded hash."""
    candidates_df = edges_df.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, choice)"
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("choice", F.xxhash64(F.lit(step), "choice")).alias("label")
    )


def _apply_labels(
    df: DataFrame, labels: Measured, node_col: str, output_col: str
) -> DataFrame:
    lookup = labels.select(
        F.col("node").alias(node_col), F.col("label").alias(output_col)
    )
    return lookup_join(df, lookup, [node_col]).withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label the components in memory, once the contracted graph fits in a single task."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1), return_inverse=True
    )
    roots = union_edges(np.arange(len(nodes)), *node_indices.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "label": nodes[roots]})
