"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for each hash table. Here the minhashes are grouped
into a few small collections (half-bands), and each pair of collections forms the key of one table,
so m collections give m (m - 1) / 2 tables. See Andoni and Indyk, "Efficient algorithms for
substring near neighbor problem" (SODA 2006).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_get,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from sluiceway.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    run_offsets,
)
from sluiceway.llm.batches import (
    Batches,
    add_batch_columns,
    column,
    map_batches,
    slice_batches,
    rebatch_by_key,
)
from sluiceway.llm.components import (
    connected_components,
    with_component_ids,
    with_roots,
)
from sluiceway.llm.joins import join_and_deduplicate, pack_rows, row_key
from sluiceway.llm.words import NOT_WHITE_SPACE, Words
from sluiceway.operators.joins import salted_skew_join
from sluiceway.operators.lookup import Lookup
from sluiceway.workspace import Workspace

_TILE_SIDE = 1024
_PARITY_BITS = 1024


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH parameters.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``min_percent``.
    The defaults compute 72 minhashes for 276 tables, where standard banding would need 1,656.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_collections: int = 24
    collection_size: int = 3
    seed: int = 0

    def __post_init__(self):
        if not 2 <= self.n_collections <= 63:
            raise ValueError("n_collections must lie between 2 and 63")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that a pair collides in no hash table (a false negative).

        With the defaults, this is 4e-5 at a similarity of 0.75 and 9e-7 at 0.8.
        """
        p_match = similarity**self.collection_size
        n = self.n_collections
        return (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1)

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = Words.of(texts, NOT_WHITE_SPACE).hashes()
        width = self.shingle_words
        starts = lengths_to_offsets(words.lengths + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], words.lengths)] = words.values
        hashes = padded[:-width]
        for shift in range(1, width):
            hashes = (hashes ^ hashes >> np.uint64(29)) * GOLDEN_RATIO_64 + padded[
                shift : shift - width
            ]
        counts = np.where(
            words.lengths > 0, np.maximum(1, words.lengths - width + 1), 0
        )
        shingles = Ragged(
            mix64(hashes[concat_ranges(starts[:-1], counts)]),
            lengths_to_offsets(counts),
        )
        for row in range(len(shingles)):
            shingles[row].sort()
        is_new = np.ones(len(shingles.values) + 1, bool)
        is_new[1:-1] = shingles.values[1:] != shingles.values[:-1]
        is_new[shingles.offsets] = True
        return shingles.where(is_new[:-1])

    def sketch(self, texts: pa.Array) -> list:
        """Return each text's shingle count, 128-bit shingle set digest and half-band hashes."""
        shingle_sets = self.shingles(texts)
        digests = np.column_stack(
            [
                shingle_sets.reduce(np.add),
                shingle_sets.reduce(np.add, mix64(shingle_sets.values)),
            ]
        )
        shape = (self.n_collections, self.collection_size)
        permutations = (
            np.random.default_rng(self.seed).integers(0, 1 << 32, shape, np.uint32) | 1
        )
        hashes = shingle_sets.values.astype(np.uint32)
        signatures = [
            shingle_sets.reduce(np.minimum, row[:, None] * hashes)
            for row in permutations
        ]
        half_bands = np.arange(self.n_collections, dtype=np.uint64)
        for minhashes in np.transpose(signatures, (1, 2, 0)):
            half_bands = mix64(half_bands * GOLDEN_RATIO_64 + minhashes)
        row_offsets = np.arange(len(shingle_sets) + 1)
        return [
            shingle_sets.lengths,
            Ragged(digests.ravel(), 2 * row_offsets).to_binary(),
            Ragged(
                half_bands.ravel().view(np.int64), self.n_collections * row_offsets
            ).to_lists(),
        ]


def find_near_duplicates(
    docs: DataFrame,
    *,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return each row's id, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
    size forms a single shingle. A text that is null or has no words matches nothing. Every match is
    verified against the full shingle sets. ``component_id`` is the minimum id in the row's connected
    component, and ``kept`` is true if that is the row's own id; a null id is kept only if its
    component has no other id. Duplicate rows get the same result, and other columns are ignored.
    """
    return _find_duplicate_components(docs, settings, id_col, text_col).select(
        col("key.id").alias(id_col),
        "n_shingles",
        col("least.id").alias("component_id"),
        col("key.id").eqNullSafe(col("least.id")).alias("kept"),
    )


def remove_near_duplicates(
    docs: DataFrame,
    *,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the row with the minimum id in each component, preserving all columns.

    Rows with the same id and text are deduplicated, even if the text has no words.
    """
    decisions = Workspace(docs.sparkSession).keep(
        _find_duplicate_components(docs, settings, id_col, text_col)
        .groupBy("key", (col("key") == col("least")).alias("stays"))
        .count()
        .where("NOT stays OR count > 1")
        .drop("count")
    )
    flagged = Lookup(decisions, "key").enrich(
        pack_rows(docs, id_col, text_col), col("key")
    )
    retained = flagged.where(col("stays").isNull())
    if decisions.where("stays").count():
        retained = retained.unionByName(flagged.where("stays").dropDuplicates(["key"]))
    return retained.select("row.*")


def _find_duplicate_components(
    docs: DataFrame, settings: MinHashSettings, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with its component's minimum key as ``least``."""
    workspace = Workspace(docs.sparkSession)
    keyed_docs = docs.select(
        row_key(id_col, text_col).alias("key"), column(text_col).alias("text")
    )
    sketch_schema = "n_shingles bigint, digest binary, halves array<bigint>"
    sketches = workspace.keep(
        add_batch_columns(
            keyed_docs, [col("text")], settings.sketch, sketch_schema, ["key"]
        )
    )
    non_empty = sketches.where("n_shingles > 0")
    # Collapse all texts with the same shingle set into a single graph node.
    nodes = workspace.keep(
        non_empty.groupBy("digest")
        .agg(
            F.min("key").alias("key"),
            first("halves").alias("halves"),
            count("*").alias("n"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    candidates = workspace.keep(_drop_unique_half_bands(nodes))
    candidate_keys = candidates.select("key", "node", (col("n") > 1).alias("repeated"))
    texts = workspace.keep(
        join_and_deduplicate(keyed_docs, candidate_keys).select("node", "text")
    )
    components = _cluster_bucket_members(
        candidates.select("node", "halves"), texts, settings, workspace
    )

    digest_groups = nodes.select("node", "digest", col("key").alias("first_id"))
    digest_groups = with_component_ids(digest_groups, components, workspace)
    counts = nodes.select("digest", col("n").alias("count"))
    clustered = salted_skew_join(
        non_empty.drop("halves"), digest_groups, "digest", "key", counts=counts
    )
    empty = sketches.where("n_shingles = 0").select(
        "key", "n_shingles", col("key").alias("least")
    )
    return empty.union(clustered.select("key", "n_shingles", "component_id"))


def _drop_unique_half_bands(nodes: DataFrame) -> DataFrame:
    """Drop half-bands unique to one node, since bucket keys built from them cannot collide."""
    unique_masks = (
        nodes.select("node", posexplode("halves").alias("place", "half"))
        .groupBy("half")
        .agg(
            count("*").alias("n"),
            F.min("node").alias("node"),
            F.min("place").alias("place"),
        )
        .where("n = 1")
        .groupBy("node")
        .agg(expr("bit_or(shiftleft(1L, place))").alias("alone"))
    )
    mask = coalesce("alone", lit(0))
    shared = F.filter("halves", lambda _, index: bit_get(mask, index) == 0)
    with_shared = (
        nodes.join(unique_masks, "node", "left")
        .withColumn("halves", shared)
        .drop("alone")
    )
    return with_shared.where(F.size("halves") >= 2)


def _assign_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Explode each node into one row per pair of ``halves``, with the pair's hash as ``bucket``."""
    return (
        nodes.withColumn("one", explode("halves"))
        .withColumn("two", explode("halves"))
        .where("one < two")
        .withColumn("bucket", xxhash64("one", "two"))
        .drop("halves", "one", "two")
    )


def _cluster_bucket_members(
    nodes: DataFrame, texts: DataFrame, settings: MinHashSettings, workspace: Workspace
) -> DataFrame:
    """Compute the same components as an all-pairs comparison per bucket, using fewer comparisons.

    Each member is first compared with its bucket's pivot, which clusters groups of near duplicates
    in linear time. A second pass considers only pairs that are still in different components.
    """
    members = _assign_lsh_buckets(nodes)
    buckets = workspace.keep(
        members.groupBy("bucket")
        .agg(F.min("node").alias("other"), count("*").alias("count"))
        .where("count > 1")
    )
    with_pivots = salted_skew_join(members, buckets, "bucket", "node", counts=buckets)
    pairs = workspace.keep(
        with_pivots.where("node != other").select("node", "other").distinct()
    )
    components = connected_components(
        _verify_candidate_pairs(pairs, texts, settings, workspace), workspace
    )

    nodes_with_roots = workspace.keep(with_roots(nodes, components))
    pairs = workspace.keep(
        _find_candidate_pairs(
            _assign_lsh_buckets(nodes_with_roots), texts, settings, workspace
        )
    )
    if not pairs.count():
        return components
    edges = _verify_candidate_pairs(pairs, texts, settings, workspace)
    return (
        connected_components(edges.union(components), workspace)
        if edges.count()
        else components
    )


def _find_candidate_pairs(
    members: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return same-bucket pairs from different components that may meet the similarity threshold.

    Only nodes outside a bucket's largest component (the probe side) need to be compared with the
    bucket's members. Both sides are split into blocks, and each pair of blocks (a tile) is
    prefiltered in one task. Buckets with more than one probe block are first pruned of members
    that cannot match another component.
    """
    mixed_buckets, counts = _find_multi_component_buckets(members, workspace)
    if counts["crowded"]:
        members = _prune_low_overlap_members(
            members, mixed_buckets, texts, settings, workspace
        )
        mixed_buckets, _ = _find_multi_component_buckets(members, workspace)
    n_member_blocks = ceil(col("count") / _TILE_SIDE)
    n_probe_blocks = ceil((col("count") - col("n")) / _TILE_SIDE)
    outside_main = col("root") != col("main")
    node_hash = xxhash64("node")
    is_probe = col("asks")
    other_block = col("other_block")
    probe_block = when(is_probe, pmod(node_hash, n_probe_blocks)).otherwise(other_block)
    member_block = when(is_probe, other_block).otherwise(
        pmod(node_hash, n_member_blocks)
    )
    n_tiles = when(is_probe, n_member_blocks).otherwise(n_probe_blocks)
    tile_assignments = (
        salted_skew_join(members, mixed_buckets, "bucket", "node", counts=mixed_buckets)
        .withColumn("asks", explode(array_distinct(array(lit(False), outside_main))))
        .withColumn("other_block", explode(sequence(lit(0), n_tiles - 1)))
        .withColumns(
            {
                "tile": xxhash64("bucket", probe_block, member_block),
                "outside": outside_main,
            }
        )
        .select("node", "root", "tile", "asks", "outside")
    )
    compute_parities = partial(_compute_parity_sketches, settings)
    parities = add_batch_columns(
        texts, [col("text")], compute_parities, "size bigint, parities binary", ["node"]
    )
    tiles = (
        tile_assignments.join(parities, "node")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return map_batches(
        tiles, partial(_prefilter_pairs, settings), "node bigint, other bigint"
    ).distinct()


def _find_multi_component_buckets(
    members: DataFrame, workspace: Workspace
) -> tuple[DataFrame, dict[str, int]]:
    """Return the buckets that span multiple components, and a count of the oversized ones.

    ``count`` is the bucket size, ``main`` is the root of the bucket's largest component, and ``n``
    is the number of bucket members in that component. ``crowded`` flags oversized buckets.
    """
    return workspace.keep_and_count(
        members.groupBy("bucket", "root")
        .agg(count("*").alias("n"))
        .groupBy("bucket")
        .agg(
            F.sum("n").alias("count"),
            F.max("n").alias("n"),
            max_by("root", "n").alias("main"),
        )
        .where("count > n")
        .withColumn("crowded", col("count") - col("n") > _TILE_SIDE),
        crowded=col("crowded"),
    )


def _prune_low_overlap_members(
    members: DataFrame,
    mixed_buckets: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
    workspace: Workspace,
) -> DataFrame:
    """Drop members of oversized buckets that share too few shingles with other components.

    A match must share at least ``min_percent`` of each side's shingles, so pruning causes no false
    negatives. Counting shingles takes linear time and empties buckets that were filled by
    boilerplate, such as a common passage or a page template.
    """

    def compute_shingle_lists(texts: pa.Array) -> list:
        shingle_sets = settings.shingles(texts)
        return [
            shingle_sets.lengths,
            Ragged(shingle_sets.values.view(np.int64), shingle_sets.offsets).to_lists(),
        ]

    bucket_members = salted_skew_join(
        members, mixed_buckets, "bucket", "node", counts=mixed_buckets
    )
    bucket_members = workspace.keep(
        bucket_members.select("node", "root", "bucket", "crowded")
    )
    texts_to_check = texts.join(
        bucket_members.where("crowded").select("node", "root").distinct(), "node"
    )
    shingle_sets = add_batch_columns(
        texts_to_check,
        [col("text")],
        compute_shingle_lists,
        "size int, own array<bigint>",
        ["node", "root"],
    )
    shingles = shingle_sets.select(
        "node", "root", "size", explode("own").alias("shingle")
    )
    shared_shingles = workspace.keep(
        shingles.groupBy("shingle")
        .agg(
            count("*").alias("count"), (F.min("root") < F.max("root")).alias("bridges")
        )
        .where("bridges")
    )
    candidates = (
        salted_skew_join(
            shingles, shared_shingles, "shingle", "node", counts=shared_shingles
        )
        .groupBy("node", "size")
        .count()
        .where(100 * col("count") >= settings.min_percent * col("size").cast("long"))
    )
    retained = bucket_members.where("crowded").join(candidates, "node", "left_semi")
    return workspace.keep(
        retained.unionByName(bucket_members.where("NOT crowded")).drop("crowded")
    )


def _compute_parity_sketches(settings: MinHashSettings, texts: pa.Array) -> list:
    """Return each text's shingle count and a bitmap with the parity of each hash bin's count.

    The Hamming distance between two bitmaps is a lower bound on the size of the symmetric
    difference of their shingle sets, so prefiltering on it causes no false negatives.
    """
    shingle_sets = settings.shingles(texts)
    bins = shingle_sets.owners() * _PARITY_BITS + (
        shingle_sets.values % _PARITY_BITS
    ).astype(np.int64)
    bits = np.packbits(
        np.bincount(bins, minlength=len(shingle_sets) * _PARITY_BITS) & 1
    )
    return [
        shingle_sets.lengths,
        Ragged(bits, np.arange(len(shingle_sets) + 1) * _PARITY_BITS // 8).to_binary(),
    ]


def _prefilter_pairs(
    settings: MinHashSettings, batches: Batches
) -> Iterator[np.ndarray]:
    for batch in rebatch_by_key(batches, "tile"):
        node, root, size, is_probe, outside_main = (
            np.asarray(batch[name])
            for name in ("node", "root", "size", "asks", "outside")
        )
        parities = (
            Ragged.of_bytes(batch["parities"])
            .values.view(np.uint64)
            .reshape(len(batch), -1)
        )
        tiles = Ragged(np.arange(len(batch)), run_offsets(batch["tile"].to_numpy()))
        members = tiles.where(~is_probe)
        probes = np.flatnonzero(is_probe)
        probe_tiles = tiles.owners()[probes]
        for chunk in slice_by_weight(members.lengths[probe_tiles], 1 << 14):
            candidates = members.take(probe_tiles[chunk])
            left = np.repeat(probes[chunk], candidates.lengths)
            right = candidates.values
            should_compare = (root[left] != root[right]) & (
                ~outside_main[right] | (node[left] < node[right])
            )
            left = left[should_compare]
            right = right[should_compare]
            n_differing = np.bitwise_count(parities[left] ^ parities[right]).sum(
                axis=1, dtype=int
            )
            n_differing = np.maximum(n_differing, np.abs(size[left] - size[right]))
            total = size[left] + size[right]
            may_match = 100 * (total - n_differing) >= settings.min_percent * (
                total + n_differing
            )
            if may_match.any():
                yield np.sort([node[left[may_match]], node[right[may_match]]], axis=0)


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, settings: MinHashSettings, workspace: Workspace
) -> DataFrame:
    """Filter the materialized ``pairs`` to those whose exact Jaccard similarity meets the threshold."""

    def filter_similar_pairs(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text", "other_text", max_bytes=1 << 20):
            encoded_texts = pa.concat_arrays(
                [batch["text"], batch["other_text"]]
            ).dictionary_encode()
            shingle_sets = settings.shingles(encoded_texts.dictionary)
            left_indices, right_indices = encoded_texts.indices.to_numpy().reshape(
                2, -1
            )
            intersection_sizes = [
                len(
                    np.intersect1d(
                        shingle_sets[left], shingle_sets[right], assume_unique=True
                    )
                )
                for left, right in zip(left_indices, right_indices)
            ]
            union_sizes = (
                shingle_sets.lengths[left_indices]
                + shingle_sets.lengths[right_indices]
                - intersection_sizes
            )
            is_similar = (
                100 * np.array(intersection_sizes) >= settings.min_percent * union_sizes
            )
            yield batch.select(["node", "other"]).filter(is_similar).columns

    other_texts = texts.toDF("other", "other_text")
    counts = pairs.groupBy("other").count()
    with_text = salted_skew_join(pairs, texts, "node", "other")
    with_both_texts = salted_skew_join(
        with_text, other_texts, "other", "node", counts=counts
    )
    return workspace.keep(
        map_batches(with_both_texts, filter_similar_pairs, "node bigint, other bigint")
    )
