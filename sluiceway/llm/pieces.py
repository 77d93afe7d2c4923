"""SentencePiece encoding by sampling from the piece lattice, and lossless decoding."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from sluiceway.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    run_offsets,
)
from sluiceway.llm.batches import add_batch_columns, column
from sluiceway.llm.words import split_long_runs

# Larger slices amortize the forward pass over more occurrences of a word, but a lattice takes about
# 100x the memory of its text.
_SLICE_BYTES = 1 << 20
_MAX_SPAN_BYTES = 4096
_SPACE = ord(" ")
_PROBABILITY_BITS = 30


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    alpha: float | None = 0.5,
    seed: int = 0,
    verify: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row and return its id, ``piece_ids`` and ``n_pieces``, without a shuffle.

    A segmentation is sampled with probability proportional to its likelihood raised to the power
    ``alpha``; ``None`` selects the most likely one (Viterbi). Sampling depends only on ``seed``, the
    id and the text, so it is deterministic across partitionings and retries. Use a different seed
    for each epoch. ``verify`` runs a round-trip check and adds a ``lossless`` column.

    A null text gives null ``piece_ids`` and a count of zero; an empty text gives an empty list.
    Duplicate rows get the same pieces, and null ids share one random stream. Long unbroken spans
    get a piece boundary at least every 4 KB. Other columns are ignored.
    """
    model = load_piece_model(model_path)

    def encode_batch(texts: pa.Array, keys: pa.Array) -> list:
        text_bytes = Ragged.of_bytes(texts)
        pieces = model.encode(text_bytes, keys.to_numpy().view(np.uint64), alpha)
        columns = [pieces.to_lists(texts.is_null()), pieces.lengths]
        if verify:
            columns.append(
                pc.equal(model.decode(pieces).to_binary(), text_bytes.to_binary())
            )
        return columns

    inputs = [column(text_col), xxhash64(lit(seed), column(id_col).cast("string"))]
    added_schema = (
        "piece_ids array<int>, n_pieces bigint" + ", lossless boolean" * verify
    )
    return add_batch_columns(
        docs, inputs, encode_batch, added_schema, [id_col], _SLICE_BYTES
    )


def decode_pieces(
    df: DataFrame, model_path: str, *, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode piece ids into a ``text`` column, replacing any existing column of that name.

    A null list decodes to null. Control pieces, nulls and out-of-vocabulary ids are skipped, and
    byte pieces that form invalid UTF-8 decode to U+FFFD.
    """
    model = load_piece_model(model_path)

    def decode_batch(ids: pa.Array) -> list:
        filled_ids = pa.ListArray.from_arrays(ids.offsets, ids.values.fill_null(-1))
        return [
            pc.if_else(
                ids.is_null(),
                None,
                model.decode(Ragged.of_lists(filled_ids)).to_binary(),
            )
        ]

    with_bytes = add_batch_columns(
        df, [column(ids_col).cast("array<bigint>")], decode_batch, "text binary"
    )
    return with_bytes.withColumn("text", make_valid_utf8(col("text").cast("string")))


@dataclass(frozen=True)
class PieceModel:
    """An array-backed vocabulary that encodes raw bytes losslessly, without normalization.

    ``trie_steps`` holds the trie transitions, encoded as node * 256 + byte. Transition ``i`` leads
    to node ``i + 1``, whose piece id is ``trie_pieces[i]``, or -1 if no piece ends there. ``bonded``
    records, for each byte pair, whether a piece or a character can span both bytes.
    """

    spellings: Ragged
    log_probabilities: np.ndarray
    byte_pieces: np.ndarray
    trie_steps: pd.Index
    trie_pieces: np.ndarray
    bonded: np.ndarray

    def encode(self, texts: Ragged, keys: np.ndarray, alpha: float | None) -> Ragged:
        """Encode texts as piece ids using forward filtering and backward sampling.

        The forward pass runs once per distinct span, and each occurrence is sampled separately.
        """
        is_non_empty = texts.lengths > 0
        data = np.insert(texts.values, texts.offsets[:-1][is_non_empty], _SPACE)
        offsets = lengths_to_offsets(texts.lengths + is_non_empty)
        # The lattice splits into independent spans wherever no piece can cover two adjacent bytes.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.bonded[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = split_long_runs(data, np.flatnonzero(is_boundary), _MAX_SPAN_BYTES)
        # Counter-based RNG: each draw is a hash of the row's key and the offset within the text.
        counters = mix64(keys) - offsets[:-1].view(np.uint64)
        counters = np.repeat(counters, np.diff(np.searchsorted(boundaries, offsets)))
        piece_by_end = np.full(len(data), -1, np.int32)
        for chunk in slice_by_weight(np.diff(boundaries), 2 * _SLICE_BYTES):
            spans = Ragged(data, boundaries[chunk.start : chunk.stop + 1])
            for ends, pieces in self._sample(spans, counters[chunk], alpha):
                piece_by_end[ends - 1] = pieces
        return Ragged(piece_by_end, offsets).where(piece_by_end >= 0)

    def _sample(
        self, spans: Ragged, counters: np.ndarray, alpha: float | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end offsets and ids of each span's sampled pieces, from last to first."""
        distinct_spans, span_indices = spans.distinct()
        distinct_spans = Ragged.of_bytes(distinct_spans)
        lattice = _Lattice(self, distinct_spans, alpha)
        ends = spans.offsets[1:]
        nodes = distinct_spans.offsets[1:][span_indices]
        while len(nodes):
            draws = mix64(
                (counters + ends.view(np.uint64)) * GOLDEN_RATIO_64
            ) >> np.uint64(32)
            edges = lattice.pick(nodes, draws.view(np.int64) * (alpha is not None))
            yield ends, lattice.pieces[edges]
            nodes = lattice.sources[edges]
            active = np.flatnonzero(nodes)
            ends = ends[active] - lattice.lengths[edges[active]]
            nodes, counters = nodes[active], counters[active]

    def decode(self, pieces: Ragged) -> Ragged:
        """Decode piece ids to bytes, stripping the leading space added during encoding."""
        pieces = pieces.where(
            (pieces.values >= 0) & (pieces.values < len(self.spellings))
        )
        texts = self.spellings.take(pieces.values).joined(pieces.offsets)
        has_prefix = texts.lengths > 0
        has_prefix[has_prefix] = texts.values[texts.offsets[:-1][has_prefix]] == _SPACE
        data = np.delete(texts.values, texts.offsets[:-1][has_prefix])
        return Ragged(data, lengths_to_offsets(texts.lengths - has_prefix))

    def edges(self, spans: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and id of every piece that occurs within a span, longest first."""
        data = spans.values
        span_ends = np.repeat(spans.offsets[1:], spans.lengths)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_widths = np.zeros(len(data), np.int64)
        char_widths[char_starts] = np.diff(char_starts, append=len(data))
        is_covered = np.zeros(len(data), bool)
        matches = []
        starts = char_starts
        nodes = np.zeros_like(char_starts)
        length = 0
        while len(starts):
            transitions = self.trie_steps.get_indexer(
                nodes << 8 | data[starts + length]
            )
            starts = starts[transitions >= 0]
            transitions = transitions[transitions >= 0]
            length = length + 1
            pieces = self.trie_pieces[transitions]
            match_starts = starts[pieces >= 0]
            matches.append(
                (match_starts, np.full(len(match_starts), length), pieces[pieces >= 0])
            )
            is_covered[
                match_starts[char_widths[match_starts] == length, None]
                + np.arange(length)
            ] = True
            can_extend = starts + length < span_ends[starts]
            starts = starts[can_extend]
            nodes = transitions[can_extend] + 1
        uncovered = np.flatnonzero(~is_covered)
        fallback = uncovered, np.ones_like(uncovered), self.byte_pieces[data[uncovered]]
        return tuple(map(np.concatenate, zip(*reversed(matches), fallback)))


def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece model, which must have byte fallback enabled.

    Unigram model scores are log-probabilities. BPE model scores are merge ranks, which are
    converted to probabilities using Zipf's law.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    vocab, normal_pieces, byte_pieces = [], [], {}
    for piece_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            vocab.append(bytes.fromhex(piece[3:5]))
            byte_pieces[vocab[-1][0]] = piece_id
        elif (
            processor.is_control(piece_id)
            or processor.is_unknown(piece_id)
            or processor.is_unused(piece_id)
        ):
            vocab.append(b"")
        else:
            vocab.append(piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode())
            normal_pieces.append(piece_id)
    if len(byte_pieces) < 256:
        raise ValueError(f"{path} has no byte fallback, so it cannot encode every text")

    scores = np.array([processor.get_score(piece_id) for piece_id in normal_pieces])
    if np.array_equal(scores, np.floor(scores)):
        frequencies = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(frequencies / frequencies.sum())
    log_probabilities = np.full(len(vocab), scores.min())
    log_probabilities[normal_pieces] = scores

    transitions, final_transitions = {}, []
    can_span = np.zeros((256, 256), bool)
    can_span[:, 0x80:0xC0] = True
    for piece_id in normal_pieces:
        node = 0
        for byte in vocab[piece_id]:
            node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
        final_transitions.append(node - 1)
        for pair in pairwise(vocab[piece_id]):
            can_span[pair] = True
    trie_pieces = np.full(len(transitions), -1, np.int32)
    trie_pieces[final_transitions] = normal_pieces
    return PieceModel(
        Ragged.of_bytes(pa.array(vocab)),
        log_probabilities,
        np.array([byte_pieces[byte] for byte in range(256)], np.int32),
        pd.Index(list(transitions)),
        trie_pieces,
        can_span.ravel(),
    )


class _Lattice:
    """A segmentation lattice over spans, with edges and their probabilities grouped by end node.

    A node is the offset after a byte; node 0 represents the start of every span. Probabilities are
    fixed-point integers, so sampling does not depend on which other spans share the arrays.
    """

    def __init__(self, model: PieceModel, spans: Ragged, alpha: float | None):
        starts, lengths, pieces = model.edges(spans)
        depths = concat_ranges(np.zeros(len(spans), np.int64), spans.lengths)
        ends = starts + lengths
        order = np.argsort(depths[ends - 1] << 32 | ends, kind="stable")
        starts, ends = starts[order], ends[order]
        self.lengths = lengths[order]
        self.pieces = pieces[order]
        self.sources = np.where(depths[starts] == 0, 0, starts)

        scores = model.log_probabilities[self.pieces] * (1 if alpha is None else alpha)
        reducer = np.maximum if alpha is None else np.logaddexp
        edge_offsets = run_offsets(ends)
        nodes = ends[edge_offsets[:-1]]
        forward = np.zeros(len(spans.values) + 1)
        for low, high in pairwise(run_offsets(depths[nodes - 1]).tolist()):
            level = slice(edge_offsets[low], edge_offsets[high])
            scores[level] += forward[self.sources[level]]
            group_starts = edge_offsets[low:high] - level.start
            forward[nodes[low:high]] = reducer.reduceat(scores[level], group_starts)

        weights = (
            scores == forward[ends] if alpha is None else np.exp(scores - forward[ends])
        )
        self._cumulative = lengths_to_offsets(
            (weights * (1 << _PROBABILITY_BITS)).astype(np.int64)
        )
        self._first_edges, self._totals = np.zeros((2, len(forward)), np.int64)
        self._first_edges[nodes] = edge_offsets[:-1]
        self._totals[nodes] = np.diff(self._cumulative[edge_offsets])

    def pick(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Sample an incoming edge for each node, given a uniform 32-bit random draw."""
        edges = self._first_edges[nodes]
        targets = self._cumulative[edges] + (draws * self._totals[nodes] >> 32)
        upper_bounds = self._cumulative[1:]
        pending = np.flatnonzero(upper_bounds[edges] <= targets)
        while len(pending):
            edges[pending] += 1
            pending = pending[upper_bounds[edges[pending]] <= targets[pending]]
        return edges
