"""Exact substring deduplication across a corpus, using suffix arrays.

A corpus-wide suffix array does not fit on one machine, but identical windows only need to land in
the same array. Each window has an *anchor* (minimizer), the minimum hash of its n-grams, so
identical windows share an anchor. Consecutive windows with the same anchor form a *segment*.
Segments whose anchor occurs only once are not shuffled. The rest are partitioned by anchor and
sorted in small suffix arrays.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    first,
    inline_outer,
    length,
    lit,
    sha2,
    struct,
    substring,
    unhex,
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
from sluiceway.llm.suffix_array import MAX_SYMBOLS, build_suffix_array
from sluiceway.operators.joins import salted_skew_join
from sluiceway.workspace import Workspace

_SUFFIX_ARRAY_BYTES = 1 << 19
_COMPARED_BYTES = 1 << 20
_RANGES_SCHEMA = "digest binary, start int, n_windows int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 200,
    crowd: int = 5000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Returns each row's id, ``n_bytes``, ``spans`` (maximal removed byte ranges, end exclusive) and
    ``kept``, the remaining UTF-8 bytes. A removal may split a multi-byte character. All occurrences
    are removed, even if they overlap or are in the same document. Matches never cross documents.

    Null text is treated as empty. Identical texts, including duplicate rows, are searched once and
    emptied unless they are shorter than ``min_bytes``. ``crowd`` is the skew threshold: an anchor
    with more segments would overload one task, so its windows are instead partitioned and counted
    by their 128-bit digests. This does not affect the result. Other columns are ignored.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    crowd = min(crowd, MAX_SYMBOLS // (2 * min_bytes + 1))
    workspace = Workspace(docs.sparkSession)
    text = coalesce(column(text_col).cast("binary"), lit(b""))
    # A non-nullable join key lets all joins below reuse one shuffle of the texts.
    digest = coalesce(unhex(substring(sha2(text, 256), 1, 32)), lit(b""))
    hashed_docs = docs.select(
        column(id_col).alias("id"), text.alias("text"), digest.alias("digest")
    )
    is_long = length("text") >= min_bytes
    long_docs = hashed_docs.where(is_long)

    doc_sizes = workspace.keep(
        long_docs.select("id", "digest", length("text").alias("n_bytes"))
    )
    duplicate_counts = workspace.keep(
        doc_sizes.groupBy("digest").count().where("count > 1")
    )
    distinct_texts = long_docs.groupBy("digest").agg(
        first(struct("id", "text")).alias("row")
    )
    candidates = _find_candidate_segments(
        long_docs, distinct_texts, min_bytes, crowd, workspace
    )
    unique_windows = _find_unique_windows(distinct_texts, candidates, min_bytes)

    # An anti join would be pushed below the aggregate and shuffle the texts a second time.
    unique_docs = (
        distinct_texts.join(duplicate_counts, "digest", "left")
        .where(col("count").isNull())
        .join(candidates, "digest", "left")
        .join(unique_windows, "digest", "left")
        .select("row.*", "segments", "cleared")
    )
    cleaned_docs = add_batch_columns(
        unique_docs,
        [col("text"), col("segments"), col("cleared")],
        partial(_remove_repeated_spans, min_bytes),
        f"n_bytes bigint, spans {_SPANS_TYPE}, kept binary",
        ["id"],
    )
    full_span = array(struct(lit(0).alias("start"), col("n_bytes").alias("end")))
    duplicate_docs = salted_skew_join(
        doc_sizes, duplicate_counts, "digest", "id", counts=duplicate_counts
    )
    empty_spans = array().cast(_SPANS_TYPE)
    return (
        cleaned_docs.union(duplicate_docs.select("id", "n_bytes", full_span, lit(b"")))
        .union(
            hashed_docs.where(~is_long).select(
                "id", length("text"), empty_spans, "text"
            )
        )
        .withColumnRenamed("id", id_col)
    )


def _find_candidate_segments(
    docs: DataFrame,
    distinct_texts: DataFrame,
    width: int,
    skew_threshold: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the ``segments`` of each distinct text whose anchor also occurs elsewhere."""

    def extract_segments(df: DataFrame) -> DataFrame:
        schema = f"{_RANGES_SCHEMA}, anchor bigint, recurs boolean"
        return map_batches(df, partial(_split_into_segments, width), schema)

    location_hash = xxhash64("digest", "start")
    is_shared = (F.min(location_hash) < F.max(location_hash)) | F.max("recurs")
    shared_anchors = workspace.keep(
        extract_segments(docs.select("digest", "text"))
        .groupBy("anchor")
        .agg(count("*").alias("count"), is_shared.alias("shared"))
        .where("shared")
        .drop("shared")
    )
    segments = extract_segments(distinct_texts.select("digest", "row.text"))
    segment = struct(
        "start", "n_windows", "anchor", (col("count") > skew_threshold).alias("crowded")
    )
    return (
        salted_skew_join(
            segments, shared_anchors, "anchor", "digest", counts=shared_anchors
        )
        .groupBy("digest")
        .agg(collect_list(segment).alias("segments"))
    )


def _find_unique_windows(
    distinct_texts: DataFrame, suspects: DataFrame, width: int
) -> DataFrame:
    """Return each text's candidate windows that occur only once, in the ``cleared`` column."""
    content = substring("row.text", col("start") + 1, col("n_windows") + (width - 1))
    segments = (
        distinct_texts.join(suspects, "digest")
        .select("digest", "row", inline_outer("segments"))
        .select("anchor", content.alias("content"), "digest", "start", "crowded")
    )
    by_anchor = (
        segments.where("NOT crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    unique_ranges = map_batches(
        by_anchor.drop("crowded"),
        partial(_find_unique_window_ranges, width),
        _RANGES_SCHEMA,
    )

    first_location = first(struct("digest", "start")).alias("place")
    skewed_segments = (
        segments.where("crowded")
        .groupBy("content")
        .agg(count("*").alias("n"), first_location)
    )
    windows = map_batches(
        skewed_segments.select("content", "n", "place.*"),
        partial(_hash_windows, width),
        "content binary, n bigint, digest binary, start int",
    )
    window_counts = windows.groupBy("content").agg(
        F.sum("n").alias("n"), first_location
    )
    return (
        unique_ranges.union(window_counts.where("n = 1").select("place.*", lit(1)))
        .groupBy("digest")
        .agg(collect_list(struct("start", "n_windows")).alias("cleared"))
    )


def _compute_anchors(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and the indices of windows starting with their anchor n-gram."""
    ngram_size = max(8, width // 24 * 8)
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * GOLDEN_RATIO_64
    covered = 8
    while step := min(covered, ngram_size - covered):
        head = hashes[:-step]
        hashes = (head ^ head >> np.uint64(29)) * GOLDEN_RATIO_64 + hashes[step:]
        covered += step
    hashes = ngram_hashes = mix64(hashes).view(np.int64)
    while step := min(covered - ngram_size + 1, width - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes, np.flatnonzero(hashes == ngram_hashes[: len(hashes)])


def _window_start_mask(texts: Ragged, width: int) -> np.ndarray:
    """Return a mask of bytes that start a full window. Texts must be at least ``width`` bytes."""
    n_windows = texts.lengths - (width - 1)
    counts = np.column_stack([n_windows, np.full(len(texts), width - 1)])
    return np.repeat(np.tile([True, False], len(texts)), counts.ravel())


def _split_into_segments(width: int, batches: Batches) -> Iterator[tuple]:
    for batch in slice_batches(batches, "text", max_bytes=1 << 17):
        texts = Ragged.of_bytes(batch["text"])
        anchors, anchor_starts = _compute_anchors(texts.values, width)
        boundary_arrays = [
            run_offsets(anchors),
            texts.offsets[:-1],
            texts.offsets[1:] - (width - 1),
        ]
        boundaries = np.unique(np.concatenate(boundary_arrays))
        is_window_start = _window_start_mask(texts, width)[boundaries[:-1]]
        starts = boundaries[:-1][is_window_start]
        ends = boundaries[1:][is_window_start]
        # Periodic text can keep the same anchor indefinitely, so split long runs into chunks.
        n_chunks = -((starts - ends) // width)
        starts = np.repeat(starts, n_chunks) + width * concat_ranges(
            np.zeros_like(starts), n_chunks
        )
        n_windows = np.minimum(np.repeat(ends, n_chunks) - starts, width)
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        # If a segment continues after the window slides past its anchor, the anchor recurs in it.
        recurs = np.searchsorted(anchor_starts, starts) < np.searchsorted(
            anchor_starts, starts + n_windows - 1
        )
        relative_starts = starts - texts.offsets[rows]
        yield batch["digest"].take(rows), relative_starts, n_windows, anchors[
            starts
        ], recurs


def _find_unique_window_ranges(width: int, batches: Batches) -> Iterator[tuple]:
    """Yield ranges of windows that are unique among those with the same anchor."""
    for batch in rebatch_by_key(batches, "anchor"):
        contents, content_ids = Ragged.of_bytes(batch["content"]).distinct()
        _, rows, counts = np.unique(content_ids, return_index=True, return_counts=True)
        n_variants = np.diff(run_offsets(batch["anchor"].to_numpy()[rows]))
        # If an anchor's segments are all identical, every window is a known duplicate.
        all_repeated = (np.repeat(n_variants, n_variants) == 1) & (counts > 1)
        contents = contents.filter(~all_repeated)
        rows = rows[~all_repeated]
        counts = counts[~all_repeated]
        anchor_offsets = run_offsets(batch["anchor"].to_numpy()[rows])
        for anchor_slice in slice_by_weight(
            Ragged.of_bytes(contents).joined(anchor_offsets).lengths,
            _SUFFIX_ARRAY_BYTES,
        ):
            chunk = slice(
                anchor_offsets[anchor_slice.start], anchor_offsets[anchor_slice.stop]
            )
            segments = Ragged.of_bytes(contents[chunk])
            is_unique = _find_unique_window_starts(segments, width) & np.repeat(
                counts[chunk] == 1, segments.lengths
            )
            starts, ends = _runs(is_unique)
            segment_indices = np.searchsorted(segments.offsets, starts, "right") - 1
            source_rows = rows[chunk][segment_indices]
            shifts = (
                batch["start"].to_numpy()[source_rows]
                - segments.offsets[segment_indices]
            )
            yield batch["digest"].take(source_rows), starts + shifts, ends - starts


def _find_unique_window_starts(segments: Ragged, width: int) -> np.ndarray:
    """Return a mask of the starts of windows that differ from both suffix array neighbours."""
    is_unique = _window_start_mask(segments, width)
    order = build_suffix_array(segments)
    order = order[is_unique[order]]
    windows = sliding_window_view(segments.values, width)
    chunk_size = max(1, _COMPARED_BYTES // width)
    for offset in range(0, len(order), chunk_size):
        positions = order[offset : offset + chunk_size + 1]
        sorted_windows = windows[positions]
        duplicates = np.flatnonzero(
            (sorted_windows[1:] == sorted_windows[:-1]).all(axis=1)
        )
        is_unique[positions[duplicates]] = is_unique[positions[duplicates + 1]] = False
    return is_unique


def _hash_windows(width: int, batches: Batches) -> Iterator[tuple]:
    for batch in slice_batches(batches, "content"):
        digests = [
            hashlib.blake2b(content[start : start + width], digest_size=16).digest()
            for content in batch["content"].to_pylist()
            for start in range(len(content) - width + 1)
        ]
        n_windows = Ragged.of_bytes(batch["content"]).lengths - (width - 1)
        source_rows = np.repeat(np.arange(len(batch)), n_windows)
        starts = concat_ranges(batch["start"].to_numpy(), n_windows)
        yield digests, batch["n"].take(source_rows), batch["digest"].take(
            source_rows
        ), starts


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of all maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _remove_repeated_spans(
    width: int, text: pa.Array, suspects: pa.Array, cleared: pa.Array
) -> list:
    texts = Ragged.of_bytes(text)
    repeated_mask = np.zeros(len(texts.values), bool)
    for range_lists, is_repeated in ((suspects, True), (cleared, False)):
        ranges = range_lists.flatten()
        shifts = np.repeat(
            texts.offsets[:-1], range_lists.value_lengths().fill_null(0).to_numpy()
        )
        starts = ranges.field("start").to_numpy() + shifts
        repeated_mask[concat_ranges(starts, ranges.field("n_windows").to_numpy())] = (
            is_repeated
        )
    starts, ends = _runs(repeated_mask)
    ends = ends + (width - 1)
    # Merge overlapping or adjacent byte ranges, but never across text boundaries.
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | np.isin(starts[1:], texts.offsets)
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]

    span_offsets = np.searchsorted(starts, texts.offsets)
    shifts = np.repeat(texts.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - shifts, ends - shifts], ["start", "end"]
    )
    n_removed = lengths_to_offsets(ends - starts)[span_offsets]
    remaining = Ragged(
        np.delete(texts.values, concat_ranges(starts, ends - starts)),
        texts.offsets - n_removed,
    )
    return [
        texts.lengths,
        pa.ListArray.from_arrays(span_offsets, spans),
        remaining.to_binary(),
    ]
