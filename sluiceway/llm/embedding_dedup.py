"""Near-duplicate detection for embeddings, using one small-world graph index per shard."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from sluiceway.llm.arrays import Ragged
from sluiceway.llm.batches import column
from sluiceway.llm.components import (
    connected_components,
    union_sets,
    with_component_ids,
)
from sluiceway.llm.small_world import SmallWorld
from sluiceway.operators.joins import salted_skew_join
from sluiceway.workspace import Workspace

_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphSettings:
    """Settings for building and searching the graph indexes.

    ``shard_size`` is the target number of distinct vectors per shard of a label, which bounds task
    memory. Before a graph is searched, ``audit_size`` queries and as many of its own vectors are
    compared with the whole shard by brute force, and ``beam`` is doubled until recall on that
    sample reaches ``min_recall``.
    """

    shard_size: int = 8192
    degree: int = 16
    build_beam: int = 40
    beam: int = 32
    audit_size: int = 128
    min_recall: float = 0.99


def find_embedding_duplicates(
    vectors: DataFrame,
    *,
    threshold: float = 0.98,
    settings: GraphSettings = GraphSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link same-label vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns, for each row, its id, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the minimum id in its connected component), ``kept`` (whether its id equals
    ``component_id``) and ``audit_recall`` (the minimum recall measured in searches involving it).

    Identical vectors are indexed once and weighted by their count, so duplicate rows link to each
    other. Each label is split into shards, and each pair of its shards is compared in one task,
    which returns counts and a spanning forest rather than all matching pairs. A row has no links if
    its label is null, or if its vector is null, empty, all zeros or contains a null or non-finite
    value. Vectors of different lengths never link. A null id is kept only if its component has no
    other id. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    workspace = Workspace(vectors.sparkSession)
    vector = column(vector_col).cast("array<double>")
    label = column(label_col)
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    hashed_rows = vectors.select(
        column(id_col).alias("id"),
        vector.alias("vector"),
        concat_ws(":", size(vector), label.cast("string")).alias("family"),
        when(is_valid, unhex(sha2(to_json(struct(label, vector)), 256))).alias(
            "digest"
        ),
    )
    nodes = workspace.keep(
        hashed_rows.where(col("digest").isNotNull())
        .groupBy("digest", "family", "vector")
        .agg(count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    links = workspace.keep(_search_shards(nodes, threshold, settings, workspace))
    components = connected_components(
        links.where("node != root").select("node", "root"), workspace
    )
    totals = links.groupBy("node").agg(
        F.sum("n_links").alias("n"), F.min("recall").alias("recall")
    )
    node_stats = nodes.select("node", "digest", "copies", "first_id").join(
        totals, "node"
    )
    clustered_nodes = with_component_ids(node_stats, components, workspace)
    row_digests = workspace.keep(hashed_rows.select("id", "digest"))
    component_id = coalesce("component_id", "id")
    return salted_skew_join(
        row_digests, clustered_nodes, "digest", "id", "left"
    ).select(
        col("id").alias(id_col),
        coalesce(col("n") + col("copies") - 1, lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
        col("recall").alias("audit_recall"),
    )


def _search_shards(
    nodes: DataFrame, threshold: float, settings: GraphSettings, workspace: Workspace
) -> DataFrame:
    """Return ``n_links``, the union-find ``root`` and ``recall`` per node and shard pair."""

    def build_shard_index(shard: pa.Table) -> pa.Table:
        # Sorting by digest gives a pseudorandom order that is deterministic across runs.
        shard = shard.sort_by("digest")
        values = Ragged.of_lists(shard["vector"].combine_chunks()).values
        points = values.reshape(len(shard), -1)
        points = points / np.abs(points).max(axis=1, keepdims=True)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        graph = SmallWorld.build(
            points, threshold, settings.degree, settings.build_beam
        )
        serialized = {
            "nodes": shard["node"].to_numpy().tobytes(),
            "copies": shard["copies"].to_numpy().tobytes(),
            "points": points.tobytes(),
            "graph": graph.to_bytes(),
        }
        metadata = {name: shard[name][:1] for name in ("family", "shard", "n_shards")}
        return pa.table(
            metadata | {name: [value] for name, value in serialized.items()}
        )

    def search_shard_pair(pair: pa.Table) -> pa.Table:
        shards = [_Shard(row, threshold) for row in pair.sort_by("shard").to_pylist()]
        return shards[0].meet(shards[-1], settings)

    sizes = workspace.keep(nodes.groupBy("family").count())
    n_shards = ceil(col("count") / settings.shard_size).alias("n_shards")
    graphs = workspace.keep(
        salted_skew_join(
            nodes, sizes.select("family", n_shards), "family", "node", counts=sizes
        )
        .withColumn("shard", pmod(xxhash64("digest"), col("n_shards")))
        .drop("first_id")
        .groupBy("family", "shard")
        .applyInArrow(
            build_shard_index,
            "family string, shard bigint, n_shards bigint, "
            "nodes binary, copies binary, points binary, graph binary",
        ),
        large_rows=True,
    )
    other_shard = explode(sequence(lit(0), col("n_shards") - 1))
    return (
        graphs.withColumn("other", other_shard)
        .groupBy("family", least("shard", "other"), greatest("shard", "other"))
        .applyInArrow(
            search_shard_pair, "node bigint, n_links bigint, root bigint, recall double"
        )
    )


class _Shard:
    """A deserialized shard and its graph index."""

    def __init__(self, row: dict, threshold: float):
        self.nodes = np.frombuffer(row["nodes"], np.int64)
        self.copies = np.frombuffer(row["copies"], np.int64)
        self.points = np.frombuffer(row["points"]).reshape(len(self.nodes), -1)
        self.graph = SmallWorld.from_bytes(row["graph"], self.points, threshold)

    def meet(self, other: "_Shard", settings: GraphSettings) -> pa.Table:
        """Query this shard's graph with every vector in ``other``, which may be the same shard."""
        beam, recall = self._audit(other.points, settings)
        shards = [self] if other is self else [self, other]
        nodes = np.concatenate([shard.nodes for shard in shards])
        copies = np.concatenate([shard.copies for shard in shards])
        n_links = np.zeros_like(copies)
        roots = np.arange(len(nodes))
        for query_idx, match_idx in self._links(other, beam):
            query_idx += len(nodes) - len(other.nodes)
            np.add.at(n_links, query_idx, copies[match_idx])
            np.add.at(n_links, match_idx, copies[query_idx])
            union_sets(roots, query_idx, match_idx)
        recalls = np.full(len(nodes), recall)
        out = pa.table(
            {"node": nodes, "n_links": n_links, "root": nodes[roots], "recall": recalls}
        )
        return out if other is self else out.filter((n_links > 0) | (recalls < 1))

    def _links(
        self, other: "_Shard", beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of distinct linked pairs, as row indices into ``other`` and this shard."""
        adjacency = np.zeros((len(other.nodes), len(self.nodes)), bool)
        batches = [
            slice(i, i + _QUERY_BATCH_SIZE)
            for i in range(0, len(adjacency), _QUERY_BATCH_SIZE)
        ]
        for batch in batches:
            near_leaders = self.graph.near_leaders(other.points[batch], beam)
            if other is self:
                near_leaders[np.arange(len(near_leaders)), self.graph.leader[batch]] = (
                    True
                )
            adjacency[batch] = self._verified(other.points[batch], near_leaders)
        for batch in batches:
            batch_links = adjacency[batch]
            if other is self:
                batch_links = np.tril(
                    batch_links | adjacency[:, batch].T, batch.start - 1
                )
            query_idx, match_idx = np.nonzero(batch_links)
            yield query_idx + batch.start, match_idx

    def _verified(self, queries: np.ndarray, near_leaders: np.ndarray) -> np.ndarray:
        candidates = near_leaders[:, self.graph.leader]
        point_idx = np.flatnonzero(candidates.any(axis=0))
        candidates[:, point_idx] &= (
            queries @ self.points[point_idx].T >= self.graph.threshold
        )
        return candidates

    def _audit(self, queries: np.ndarray, settings: GraphSettings) -> tuple[int, float]:
        """Return the first beam width to reach ``min_recall`` and its mean recall per probe."""
        probes = np.vstack(
            [queries[: settings.audit_size], self.points[-settings.audit_size :]]
        )
        expected = probes @ self.points.T >= self.graph.threshold
        probes = probes[expected.any(axis=1)]
        expected = expected[expected.any(axis=1)]
        beam = settings.beam
        while True:
            retrieved = (
                self.graph.near_leaders(probes, beam)[:, self.graph.leader] & expected
            )
            recall = (
                np.mean(retrieved.sum(axis=1) / expected.sum(axis=1))
                if len(probes)
                else 1.0
            )
            if recall >= min(1, settings.min_recall):
                return beam, recall
            beam *= 2
