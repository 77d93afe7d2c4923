"""A positional inverted index of a corpus, with phrase and proximity search.

The index is partitioned by document. Each *segment* of a few megabytes has its own posting lists,
so building the index needs no shuffle, and posting lists stay short even for very frequent terms.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from sluiceway.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
)
from sluiceway.llm.batches import Batches, column, map_batches, slice_batches
from sluiceway.llm.words import ALPHANUMERIC, Words
from sluiceway.workspace import Workspace

_STEP_ITEMS = 1 << 19
_INDEX_SCHEMA = "segment bigint, term binary, gaps binary, place int, n_words bigint"


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index whose table has two row types for each ``segment``.

    Posting list rows have a ``term`` and its positions in the segment, delta-encoded as 32-bit
    integers in ``gaps``. Document rows have a null term, the document's ``id``, its ordinal within
    the segment (``place``) and ``n_words``.
    """

    table: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        *,
        segment_bytes: int = 6 << 20,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "PositionalIndex":
        """Index every word of every row and write the index to ``path``, which must not exist yet.

        Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
        A null text has no words. Each row is indexed as a separate document, regardless of its id.
        """

        def build_segments(batches: Batches) -> Iterator[tuple]:
            first_segment = TaskContext.get().partitionId() << 32
            for segment, batch in enumerate(
                slice_batches(batches, "text", max_bytes=segment_bytes), first_segment
            ):
                words = Words.of(batch["text"], ALPHANUMERIC)
                terms, gaps = _build_posting_lists(words)
                nulls = pa.nulls(len(terms))
                yield nulls, np.full(
                    len(terms), segment
                ), terms, gaps.to_binary(), nulls, nulls
                nulls = pa.nulls(len(batch))
                doc_indices = np.arange(len(batch))
                n_words = np.diff(words.offsets)
                yield batch["id"], np.full(
                    len(batch), segment
                ), nulls, nulls, doc_indices, n_words

        rows = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
        schema = StructType([rows.schema["id"], *StructType.fromDDL(_INDEX_SCHEMA)])
        table = map_batches(rows, build_segments, schema)
        table.write.parquet(path, compression="zstd")
        return cls(docs.sparkSession.read.schema(table.schema).parquet(path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.parquet(path))

    @property
    def documents(self) -> DataFrame:
        is_document = col("place").isNotNull()
        return self.table.where(is_document).select("segment", "place", "id", "n_words")

    def search(
        self,
        items: DataFrame,
        *,
        window: int | None = None,
        slack: int = 0,
        block_bytes: int = 16 << 20,
        id_col: str = "item_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Find all occurrences of the query items in the indexed documents.

        The result has ``segment``, ``place``, ``id``, ``item_id``, ``start`` and ``end``, where
        ``start`` and ``end`` (exclusive) are word offsets within the document.

        Each item is searched as one phrase or, if ``window`` is set, as its word n-grams of that
        size; an item shorter than the window is a single phrase. A phrase matches where its words
        appear in order with at most ``slack`` intervening words in total. Overlapping matches of
        an item are merged. An item with no words matches nothing.

        Items are broadcast in blocks of about ``block_bytes``, with one index scan per block.
        Posting lists are filtered to the query terms before the shuffle.
        """
        items = items.select(
            column(id_col).alias("item_id"), column(text_col).alias("text")
        )
        items = items.where(col("text").isNotNull()).distinct()
        n_bytes = items.agg(F.sum(octet_length("text") + 64)).first()[0] or 1
        n_blocks = -(-n_bytes // block_bytes)
        if n_blocks == 1:
            return self._search_block(items, window, slack)
        workspace = Workspace(items.sparkSession)
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        blocks = (items.where(block_id == i) for i in range(n_blocks))
        results = (
            workspace.keep(self._search_block(block, window, slack)) for block in blocks
        )
        return reduce(DataFrame.union, results)

    def _search_block(
        self, items: DataFrame, window: int | None, slack: int
    ) -> DataFrame:
        spark = items.sparkSession
        block = items.toArrow()
        words = Words.of(block["text"].combine_chunks(), ALPHANUMERIC)
        terms, term_ids = words.spellings.distinct()
        terms = terms.cast(pa.binary())
        broadcast_items = spark.sparkContext.broadcast(
            (block["item_id"], terms, term_ids, words.offsets)
        )

        def search_segment(rows: pa.Table) -> pa.Table:
            item_ids, terms, term_ids, offsets = broadcast_items.value
            documents = rows.filter(rows["term"].is_null()).sort_by("place")
            segment = _Segment(rows.filter(rows["term"].is_valid()), terms, documents)
            item_indices, starts, ends = segment.find(
                Ragged(term_ids, offsets), window, slack
            )
            doc_indices = np.searchsorted(segment.document_starts, starts, "right") - 1
            doc_offsets = segment.document_starts[doc_indices]
            return (
                documents.select(["segment", "place", "id"])
                .take(doc_indices)
                .append_column("item_id", item_ids.take(item_indices))
                .append_column("start", pa.array(starts - doc_offsets))
                .append_column("end", pa.array(ends - doc_offsets))
            )

        query_terms = pa.table(
            {"wanted": pa.concat_arrays([terms, pa.nulls(1, terms.type)])}
        )
        join_condition = col("term").eqNullSafe(col("wanted"))
        fields = [*self.documents.drop("n_words").schema, items.schema["item_id"]]
        schema = StructType(fields).add("start", "long").add("end", "long").toNullable()
        return (
            self.table.join(
                broadcast(spark.createDataFrame(query_terms)),
                join_condition,
                "left_semi",
            )
            .groupBy("segment")
            .applyInArrow(search_segment, schema)
        )


def _build_posting_lists(words: Words) -> tuple[pa.Array, Ragged]:
    terms, term_ids = words.spellings.distinct()
    positions = np.sort(
        term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
    ).astype("<u4")
    offsets = lengths_to_offsets(np.bincount(term_ids, minlength=len(terms)))
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    return terms, Ragged(gaps, offsets)


class _Segment:
    """One segment's postings for the query terms, as a sorted array of term id * 2^32 + position."""

    def __init__(self, posting_lists: pa.Table, terms: pa.Array, documents: pa.Table):
        term_ids = pc.index_in(posting_lists["term"], terms).to_numpy().astype(np.int64)
        order = np.argsort(term_ids)
        gap_bytes = Ragged.of_bytes(posting_lists["gaps"].take(order).combine_chunks())
        prefix_sums = lengths_to_offsets(gap_bytes.values.view("<u4"))
        lengths = gap_bytes.lengths // 4
        bases = (term_ids[order] << 32) - prefix_sums[gap_bytes.offsets[:-1] // 4]
        self.postings = np.append(
            prefix_sums[1:] + np.repeat(bases, lengths), np.iinfo(np.int64).max
        )
        self.frequencies = np.zeros(len(terms), np.int64)
        self.frequencies[term_ids[order]] = lengths
        self.list_starts = lengths_to_offsets(self.frequencies)
        self.document_starts = lengths_to_offsets(documents["n_words"].to_numpy())

    def find(self, items: Ragged, window: int | None, slack: int) -> np.ndarray:
        """Return the merged match spans as an array with three rows: item index, start and end."""
        widths = np.minimum(items.lengths, window or items.lengths)
        n_phrases = np.where(widths > 0, items.lengths - widths + 1, 0)
        item_indices = np.repeat(np.arange(len(items)), n_phrases)
        phrase_starts = concat_ranges(items.offsets[:-1], n_phrases)
        widths = widths[item_indices]
        n_missing = lengths_to_offsets(self.frequencies[items.values] == 0)
        has_all_terms = n_missing[phrase_starts + widths] == n_missing[phrase_starts]
        item_indices, phrase_starts, widths = (
            item_indices[has_all_terms],
            phrase_starts[has_all_terms],
            widths[has_all_terms],
        )
        spans = [np.zeros((3, 0), np.int64)]
        for chunk in slice_by_weight(widths, _STEP_ITEMS):
            terms = items.values[
                concat_ranges(phrase_starts[chunk], widths[chunk])
            ].astype(np.int64)
            matches = self._match(
                Ragged(terms, lengths_to_offsets(widths[chunk])), slack
            )
            spans += [
                _merge_overlapping_spans(item_indices[chunk][phrase_ids], *bounds)
                for phrase_ids, *bounds in matches
            ]
        return _merge_overlapping_spans(*np.hstack(spans))

    def _match(self, phrases: Ragged, slack: int) -> Iterator[tuple]:
        """Match phrases by intersecting their posting lists, from rarest to most frequent term."""
        frequency_order = np.lexsort(
            (self.frequencies[phrases.values], phrases.owners())
        )
        terms = phrases.values[frequency_order]
        term_offsets = frequency_order - np.repeat(
            phrases.offsets[:-1], phrases.lengths
        )
        phrase_starts = phrases.offsets[:-1]
        widths = phrases.lengths
        n_anchors = self.frequencies[terms[phrase_starts]]
        for chunk in slice_by_weight(n_anchors * (slack + 1), _STEP_ITEMS):
            phrase_ids = np.repeat(np.arange(chunk.start, chunk.stop), n_anchors[chunk])
            anchors = self.postings[
                concat_ranges(
                    self.list_starts[terms[phrase_starts[chunk]]], n_anchors[chunk]
                )
            ]
            start = (anchors & 0xFFFFFFFF) - term_offsets[phrase_starts[phrase_ids]]
            start = (start[:, None] - np.arange(slack + 1)).ravel()
            phrase_ids = np.repeat(phrase_ids, slack + 1)[start >= 0]
            start = start[start >= 0]
            rank = 1
            while len(phrase_ids):
                is_complete = widths[phrase_ids] == rank
                if is_complete.any():
                    yield self._confirm(
                        phrases, phrase_ids[is_complete], start[is_complete], slack
                    )
                    phrase_ids = phrase_ids[~is_complete]
                    start = start[~is_complete]
                min_position = start + term_offsets[phrase_starts[phrase_ids] + rank]
                within_slack = (
                    self._next(terms[phrase_starts[phrase_ids] + rank], min_position)
                    <= min_position + slack
                )
                phrase_ids = phrase_ids[within_slack]
                start = start[within_slack]
                rank = rank + 1

    def _confirm(
        self, phrases: Ragged, phrase_ids: np.ndarray, start: np.ndarray, slack: int
    ) -> tuple:
        """Return the candidates whose terms appear in order within a single document.

        All candidate phrases must have the same number of terms.
        """
        width = phrases.lengths[phrase_ids[0]]
        end = start + width
        if slack:
            first_term_matches = (
                self._next(phrases.values[phrases.offsets[phrase_ids]], start) == start
            )
            phrase_ids = phrase_ids[first_term_matches]
            start = start[first_term_matches]
            end = start + 1
            for term_offset in range(1, width):
                next_position = self._next(
                    phrases.values[phrases.offsets[phrase_ids] + term_offset], end
                )
                end = np.minimum(next_position, start + width + slack) + 1
        doc_end = self.document_starts[
            np.searchsorted(self.document_starts, start, "right")
        ]
        in_bounds = end <= np.minimum(doc_end, start + width + slack)
        return phrase_ids[in_bounds], start[in_bounds], end[in_bounds]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or at least 2^32 if none."""
        bases = terms << 32
        return self.postings[np.searchsorted(self.postings, bases | positions)] - bases


def _merge_overlapping_spans(
    item_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge the overlapping spans of each item."""
    order = np.argsort(item_indices << 32 | starts)
    starts = (item_indices << 32 | starts)[order]
    ends = np.maximum.accumulate((item_indices << 32 | ends)[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return np.stack([starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF])
