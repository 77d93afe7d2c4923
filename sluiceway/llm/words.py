"""Vectorized word splitting and hashing for batches of text, with no Python call per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sluiceway.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9a-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts: text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    spellings: Ragged
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes) -> "Words":
        """Lowercase A-Z and extract maximal runs of ``word_bytes``. Null texts have no words."""
        text_bytes = Ragged.of_bytes(texts)
        lowercased = text_bytes.values.tobytes().lower()
        in_word = np.frombuffer(lowercased.translate(word_bytes), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[text_bytes.offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        lengths = np.flatnonzero(in_word > continues_word[1:]) + 1 - starts
        words = Ragged(
            np.frombuffer(lowercased, np.uint8)[in_word], lengths_to_offsets(lengths)
        )
        return cls(words, np.searchsorted(starts, text_bytes.offsets))

    def hashes(self) -> Ragged:
        """Return the word hashes, grouped by text."""
        return Ragged(hash_words(self.spellings), self.offsets)

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded little-endian integer."""
        prefixes = _sliding_uint64_view(self.spellings.values)[
            self.spellings.offsets[:-1]
        ]
        return prefixes & _LOW_BYTE_MASKS[np.minimum(self.spellings.lengths, 8)]


def hash_words(words: Ragged) -> np.ndarray:
    """Compute a 64-bit hash of each byte string, processing eight bytes at a time."""
    windows = _sliding_uint64_view(words.values)
    starts = words.offsets[:-1]
    lengths = words.lengths

    def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        chunks = windows[positions] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
        return mix64(mix64(chunks) + n_remaining.view(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra)
    offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(starts[word_idx] + offsets, lengths[word_idx] - offsets),
    )
    return hashes


def split_long_runs(
    data: np.ndarray, offsets: np.ndarray, max_bytes: int
) -> np.ndarray:
    """Add offsets that split long runs about every ``max_bytes``, at UTF-8 character boundaries."""
    long_runs = np.flatnonzero(np.diff(offsets) > max_bytes)
    n_splits = (offsets[long_runs + 1] - offsets[long_runs] - 1) // max_bytes
    splits = np.repeat(offsets[long_runs], n_splits) + max_bytes * concat_ranges(
        np.ones_like(long_runs), n_splits
    )
    for _ in range(3):
        splits -= data[splits] & 0xC0 == 0x80
    return (
        np.insert(offsets, np.repeat(long_runs + 1, n_splits), splits)
        if len(splits)
        else offsets
    )


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
