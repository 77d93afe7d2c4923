"""Byte-level BPE vocabularies in tiktoken's format."""

import base64
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession

from sluiceway.llm.arrays import Ragged
from sluiceway.llm.words import byte_class, split_long_runs, hash_words

# Pre-tokenization regex used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Fast path: words with no whitespace other than a leading space can skip the slow lookahead.
_PLAIN_WORD = r"^ ?[^\x09-\x0D\x85\pZ]+$"
_PLAIN_WORDS_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)|\s+", r"\n")

_MAX_WORD_BYTES = 1 << 18
_MEMO_BITS, _MEMO_BYTES = 22, 24 << 20
_PRINTABLE, _LETTER, _PUNCTUATION = map(
    byte_class, (rb"[!-~]", rb"[A-Za-z]", rb"[!,.:;?]")
)


@dataclass(frozen=True)
class BytePairs:
    """BPE merge ranks. They are serialized with tasks, so executors need no vocabulary file."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> "BytePairs":
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def end_of_text(self) -> int:
        """The end-of-text token ID, which is the first ID after the vocabulary."""
        return max(self.ranks.values()) + 1

    @property
    def token_type(self) -> np.dtype:
        return np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    def encoding(self, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    def encoders(self, spark: SparkSession) -> Callable[[], "WordEncoder"]:
        """Return a factory that each task calls to create its encoder.

        Each Python worker reuses its copy of a broadcast, so the cache persists across tasks.
        """
        broadcast_cache = spark.sparkContext.broadcast({})
        return lambda: WordEncoder(self, broadcast_cache.value)


class WordEncoder:
    """BPE encoder that produces the same token IDs as tiktoken, caching the result per word.

    Unbroken runs are split every 256 KB, since tiktoken fails on much longer ones.

    ``cache`` holds the ``words`` seen so far, their packed ``tokens``, and ``slots``, which maps
    each hash to the index of the latest word with that hash. It is reset when full.
    """

    def __init__(self, vocabulary: BytePairs, cache: dict):
        self._general = vocabulary.encoding()
        self._plain = vocabulary.encoding(_PLAIN_WORDS_PATTERN)
        self._line_feed = vocabulary.ranks[b"\n"]
        self._token_type = vocabulary.token_type
        self._memo = cache

    def __call__(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.of_bytes(texts)
        word_offsets = split_long_runs(
            text_bytes.values, _find_safe_split_offsets(text_bytes), _MAX_WORD_BYTES
        )
        cache_indices = self._entries(Ragged(text_bytes.values, word_offsets))
        token_bytes = Ragged.of_bytes(self._memo["tokens"].take(cache_indices))
        offsets = (
            token_bytes.offsets[np.searchsorted(word_offsets, text_bytes.offsets)]
            // self._token_type.itemsize
        )
        return Ragged(token_bytes.values.view(self._token_type), offsets)

    def _entries(self, words: Ragged) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any cache misses."""
        cache = self._memo
        if not cache or cache["words"].nbytes > _MEMO_BYTES:
            empty_entry = pa.array([b""], pa.large_binary())
            cache.update(
                words=empty_entry,
                tokens=empty_entry,
                slots=np.zeros(1 << _MEMO_BITS, np.int32),
            )
        slots = (hash_words(words) >> np.uint64(64 - _MEMO_BITS)).view(np.int64)
        cache_indices = cache["slots"][slots]
        misses = np.flatnonzero(
            pc.not_equal(cache["words"].take(cache_indices), words.to_binary())
        )
        new_words, inverse_indices = words.take(misses).distinct()
        cache_indices[misses] = len(cache["words"]) + inverse_indices
        cache.update(
            tokens=pa.concat_arrays(
                [cache["tokens"], self._encode(new_words.cast(pa.string()))]
            ),
            words=pa.concat_arrays([cache["words"], new_words]),
        )
        cache["slots"][slots[misses]] = cache_indices[misses]
        return cache_indices

    def _encode(self, words: pa.Array) -> pa.Array:
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD))
        plain_tokens = self._encode_together(
            pc.if_else(is_plain, words, "")
        ).to_binary()
        fallback_tokens = [
            np.array(self._general.encode_ordinary(word), self._token_type).tobytes()
            for word in words.filter(~is_plain).to_pylist()
        ]
        return pc.replace_with_mask(
            plain_tokens, ~is_plain, pa.array(fallback_tokens, plain_tokens.type)
        )

    def _encode_together(self, words: pa.Array) -> Ragged:
        lines = Ragged.of_bytes(
            pc.binary_join_element_wise(words, "", "\n")
        ).values.tobytes()
        tokens = self._plain.encode_to_numpy(lines.decode(), disallowed_special=())
        word_ends = np.flatnonzero(tokens == self._line_feed)
        tokens_by_word = Ragged(
            tokens.astype(self._token_type), np.append(0, word_ends)
        )
        return tokens_by_word.where(tokens != self._line_feed)


def _find_safe_split_offsets(text_bytes: Ragged) -> np.ndarray:
    """Return offsets where the split pattern starts a match regardless of the wider context.

    These are before a space adjacent to a printable ASCII character, on both sides of a line feed
    between two such characters, and between a letter and a punctuation mark.
    """
    padded = b"\0" + text_bytes.values.tobytes() + b"\0"
    is_printable, is_letter, is_punctuation = (
        np.frombuffer(padded.translate(lookup_table), bool)
        for lookup_table in (_PRINTABLE, _LETTER, _PUNCTUATION)
    )
    at_space = (text_bytes.values == 0x20) & (is_printable[:-2] | is_printable[2:])
    at_line_feed = (text_bytes.values == 0x0A) & is_printable[:-2] & is_printable[2:]
    is_boundary = np.append(
        at_space | at_line_feed | is_letter[:-2] & is_punctuation[1:-1], True
    )
    is_boundary[1:] |= at_line_feed
    is_boundary[text_bytes.offsets] = True
    return np.flatnonzero(is_boundary)
