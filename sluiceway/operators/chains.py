"""Iterative graph traversal to arbitrary depth.

Each iteration at least doubles the distance covered, so a path of a million edges takes at most
twenty iterations. Each iteration is materialized in a workspace. Joins are skew-resistant: none
shuffles all of a high-degree node's incoming edges to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from sluiceway.operators.joins import salted_skew_join
from sluiceway.operators.lookup import BROADCAST_LIMIT_BYTES, Lookup
from sluiceway.workspace import Workspace

# Number of pointer jumps that share one broadcast and one write when the nodes fit in a broadcast.
_JUMPS_PER_PASS = 3


def find_roots(
    nodes_df: DataFrame, *, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Replace the ``parent`` of each distinct ``node`` with its ``root`` and ``depth``.

    A node whose parent is null or missing from the input is a root. ``root`` and ``depth`` are null
    for a node whose ancestors form a cycle. Other columns are preserved.
    """
    workspace = Workspace(nodes_df.sparkSession)
    # For an unresolved node, ``root`` is its highest ancestor so far and ``parent`` the next one.
    initial_columns = {"root": col("node"), "depth": lit(0).cast("long")}
    nodes_df = workspace.keep(nodes_df.withColumns(initial_columns))
    is_resolved = col("parent").isNull()
    resolved_df = nodes_df.where(is_resolved)
    pending_df = nodes_df.where(~is_resolved)
    while True:
        ancestor = struct("parent", "root", "depth").alias("_above")
        ancestors_df = resolved_df.unionByName(pending_df).select("node", ancestor)
        ancestor_lookup = Lookup(ancestors_df, "node", broadcast_limit=broadcast_limit)
        for _ in range(_JUMPS_PER_PASS if ancestor_lookup.fits_broadcast else 1):
            pending_df = _jump_pointers(pending_df, ancestor_lookup)
        updated_df, counts = workspace.keep_and_count(
            pending_df, arrived=is_resolved, left=~is_resolved
        )
        resolved_df = resolved_df.unionByName(updated_df.where(is_resolved))
        pending_df = updated_df.where(~is_resolved)
        # If any pending node has a root, each iteration resolves at least one node on its path.
        if not (counts["arrived"] and counts["left"]):
            cyclic_df = pending_df.drop("root", "depth")
            return resolved_df.unionByName(cyclic_df, allowMissingColumns=True).drop(
                "parent"
            )


def find_shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return the shortest path length, ``n_steps``, for each connected ``source`` and ``target``.

    Self-pairs are excluded. Once all paths up to length k are known, the next shortest paths
    consist of a path of exactly length k followed by a known path. Joining only those avoids a
    full self-join of all paths.
    """
    workspace = Workspace(edges_df.sparkSession)
    not_self_loop = col("source") != col("target")
    paths_df = workspace.keep(
        edges_df.where(not_self_loop).distinct().withColumn("n_steps", lit(1))
    )
    max_length, new_paths_df = 1, paths_df
    while True:
        frontier_df = new_paths_df.where(col("n_steps") == max_length).select(
            "source", "target"
        )
        suffixes_df = paths_df.withColumnRenamed("source", "via")
        extended_df = (
            salted_skew_join(
                frontier_df.toDF("source", "via"), suffixes_df, "via", "source"
            )
            .where(not_self_loop)
            .groupBy("source", "target")
            .agg((F.min("n_steps") + max_length).alias("n_steps"))
            .join(paths_df, ["source", "target"], "left_anti")
        )
        max_length *= 2
        new_paths_df, counts = workspace.keep_and_count(
            extended_df, longest=col("n_steps") == max_length
        )
        paths_df = paths_df.unionByName(new_paths_df)
        if not counts["longest"]:
            return paths_df


def _jump_pointers(nodes_df: DataFrame, ancestor_lookup: Lookup) -> DataFrame:
    """Advance each node's ``parent``, ``root`` and ``depth`` using its parent's lookup entry."""
    # Resolved nodes join on their own ID so that null does not become a hot join key.
    joined_df = ancestor_lookup.enrich(nodes_df, coalesce("parent", "node"))
    ancestor = when(col("parent").isNotNull(), col("_above"))
    updated_columns = {
        "parent": ancestor["parent"],
        "root": coalesce(ancestor["root"], "root"),
        "depth": coalesce(col("depth") + 1 + ancestor["depth"], "depth"),
    }
    return joined_df.withColumns(updated_columns).drop("_above")
