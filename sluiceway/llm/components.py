"""Distributed connected components for graphs that may not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from sluiceway.llm.arrays import mix64
from sluiceway.llm.batches import Batches, map_batches
from sluiceway.operators.joins import salted_skew_join
from sluiceway.workspace import Workspace


def connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``node`` and its component ``root`` for every non-root node in the edge list.

    ``edges_df`` has two non-null bigint columns. Each task rewrites its edges as star graphs,
    which are repartitioned by leaf until no leaf has two centers. Centers are chosen by hash, so
    the iteration count is roughly logarithmic even for chains, and a high-degree node sends a task
    one edge per batch. Pointer jumping then flattens the forest. Every iteration is materialized.
    """

    def materialize_and_count(df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        return workspace.keep_and_count(df, unsettled=col("unsettled"), links=lit(True))

    schema = "node bigint, root bigint, unsettled boolean"
    forest_df = map_batches(edges_df, _emit_star_edges, schema)
    needs_iteration = True
    while needs_iteration:
        by_leaf_df = forest_df.select("node", "root").repartition("node").distinct()
        forest_df, counts = materialize_and_count(
            map_batches(
                by_leaf_df.sortWithinPartitions("node"), _emit_star_edges, schema
            )
        )
        needs_iteration = counts["unsettled"] > 0
    needs_iteration = counts["links"] > 0
    while needs_iteration:
        parents_df = forest_df.select(
            col("node").alias("root"), col("root").alias("above")
        )
        forest_df, counts = materialize_and_count(
            salted_skew_join(
                forest_df.select("node", "root"), parents_df, "root", "node", "left"
            ).select(
                "node",
                coalesce("above", "root").alias("root"),
                col("above").isNotNull().alias("unsettled"),
            )
        )
        needs_iteration = counts["unsettled"] > 0
    return forest_df.select("node", "root")


def with_roots(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the ``root`` of each ``node``. An isolated node is its own root."""
    return nodes_df.join(components_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def with_component_ids(
    nodes_df: DataFrame, components_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Replace ``first_id`` with ``component_id``, the minimum ``first_id`` in each component."""
    rooted_df = workspace.keep(with_roots(nodes_df, components_df))
    min_ids_df = rooted_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return salted_skew_join(rooted_df, min_ids_df, "root", "node").drop(
        "root", "first_id"
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place (union-find). ``roots[i]`` is the minimum of i's set."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _emit_star_edges(batches: Batches) -> Iterator[tuple]:
    """Yield an edge from each node to its batch-local root, flagging batches with repeated leaves.

    The last leaf's edge is carried over to the next batch, which may have more edges for that leaf.
    """
    pending_edges = np.zeros((2, 0), np.int64)
    for batch in filter(len, batches):
        edges = np.hstack(
            [pending_edges, [values.to_numpy() for values in batch.columns]]
        )
        leaves, endpoints = edges[0], edges.ravel()
        hashes = mix64(endpoints.view(np.uint64))
        _, first_indices, hash_ranks = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = np.arange(len(first_indices))
        union_sets(roots, *hash_ranks.reshape(2, -1))
        star_edges = np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
        pending_edges = star_edges[:, star_edges[0] == leaves[-1]]
        ready_edges = star_edges[:, star_edges[0] != leaves[-1]]
        has_duplicate_leaf = bool((leaves[1:] == leaves[:-1]).any())
        yield *ready_edges, np.full(ready_edges.shape[1], has_duplicate_leaf)
    yield *pending_edges, np.full(pending_edges.shape[1], False)
