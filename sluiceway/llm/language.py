"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from sluiceway.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    slice_by_weight,
    run_offsets,
)
from sluiceway.llm.batches import (
    Batches,
    add_batch_columns,
    column,
    map_batches,
    slice_batches,
)

UNDETERMINED = "und"

# Digits, punctuation and control characters carry no language signal.
_NON_ALPHA_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Sized so that a chunk of four-byte n-grams fits in the CPU cache during hashing and sorting.
_NGRAMS_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes lowercase character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 17

    def counts(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return a CSR-style sparse matrix: each text's non-empty buckets and their counts."""
        chars = _to_normalized_code_points(texts)

        # Pack (row, bucket) into one integer key so a single sort counts all n-grams in a chunk.
        sentinel = len(texts) << self.bits
        key_dtype = np.uint32 if sentinel < 1 << 32 else np.uint64
        row_starts = np.arange(0, sentinel + 1, 1 << self.bits, dtype=key_dtype)
        unique_keys = [np.zeros(0, key_dtype)]
        counts = [np.zeros(0, np.int64)]
        for row_slice in slice_by_weight(
            chars.lengths * self.longest, _NGRAMS_PER_CHUNK
        ):
            offsets = chars.offsets[row_slice.start : row_slice.stop + 1]
            chunk = Ragged(chars.values[offsets[0] : offsets[-1]], offsets - offsets[0])
            keys = self._sorted_cells(chunk, row_starts[row_slice], row_starts[-1])
            runs = run_offsets(keys)
            unique_keys.append(keys[runs[:-1]])
            counts.append(np.diff(runs))
        all_keys = np.concatenate(unique_keys)
        buckets = (all_keys & ((1 << self.bits) - 1)).astype(np.int64)
        return Ragged(buckets, np.searchsorted(all_keys, row_starts)), np.concatenate(
            counts
        )

    def _sorted_cells(
        self, chars: Ragged, row_starts: np.ndarray, sentinel: np.integer
    ) -> np.ndarray:
        """Return the sorted (row, bucket) keys of all n-grams that do not cross a text boundary.

        ``sentinel`` must be greater than every valid key.
        """
        code_points = chars.values
        ends = chars.offsets[1:]
        keys = np.empty((self.longest, len(code_points)), row_starts.dtype)
        hashes = np.zeros(len(code_points), np.uint32)
        for offset in range(self.longest):
            last_chars = code_points[offset:]
            hashes ^= hashes >> 15
            hashes[: len(last_chars)] += last_chars
            hashes *= _HASH_MULTIPLIER
            np.right_shift(hashes, 32 - self.bits, out=keys[offset])
        keys |= np.repeat(row_starts, chars.lengths)
        for n_remaining in range(1, self.longest):
            keys[n_remaining:, ends[ends >= n_remaining] - n_remaining] = sentinel
        keys = keys.ravel()
        keys.sort()
        return keys[: np.searchsorted(keys, sentinel)]


def _to_normalized_code_points(texts: pa.Array) -> Ragged:
    """Convert each text to lowercase code points, with a single space around and between words."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    text_bytes = Ragged.of_bytes(padded)
    data = np.frombuffer(
        text_bytes.values.tobytes().translate(_NON_ALPHA_TO_SPACE), np.uint8
    )
    keep_mask = data != 0x20
    keep_mask[1:] |= data[:-1] != 0x20
    keep_mask[text_bytes.offsets[:-1][text_bytes.lengths > 0]] = True
    code_points = np.frombuffer(
        data[keep_mask].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = text_bytes.reduce(
        np.add, (keep_mask & (data & 0xC0 != 0x80)).astype(np.int32)
    )
    return Ragged(code_points, lengths_to_offsets(lengths))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: sorted ``languages``, log priors and a broadcast language x bucket matrix."""

    grams: CharNgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: Broadcast

    def identify(
        self,
        docs: DataFrame,
        *,
        text_col: str = "text",
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add ``lang_pred`` and its posterior ``score`` to the columns in ``keep`` (default: all).

        Prediction uses the full text and no other column. The result is ``und`` with score 0 if the
        text is null or has no letters, or if the model has no languages. Ties go to the language
        that sorts first. Every input row, including duplicates, produces one output row, and the
        new columns overwrite existing columns of the same name.
        """
        text = make_valid_utf8(column(text_col))
        return add_batch_columns(
            docs, [text], self.predict, "lang_pred string, score double", keep
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and its posterior probability for each text in a batch."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        buckets, counts = self.grams.counts(texts)
        log_likelihoods = [
            buckets.reduce(np.add, log_probs[buckets.values] * counts)
            for log_probs in self.log_probabilities.value
        ]
        log_joint = np.array(log_likelihoods) + self.log_priors[:, None]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        predictions = np.array(self.languages, object)[log_joint.argmax(axis=0)]
        return np.where(has_letter, predictions, UNDETERMINED), posterior * has_letter


def fit_language_model(
    docs: DataFrame,
    *,
    grams: CharNgramHasher = CharNgramHasher(),
    smoothing: float = 0.01,
    max_languages: int = 256,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit on the n-gram counts of all rows with non-null text and language, including duplicates.

    Each task pre-aggregates its rows, so at most one matrix per task is shuffled. The matrix has at
    most ``max_languages`` rows; more languages raise an error. ``smoothing`` is the fraction of a
    language's probability mass spread uniformly over all buckets. Unlike a fixed pseudo-count, it
    penalises an unseen n-gram equally regardless of how much training data a language has.
    """
    n_buckets = 1 << grams.bits
    error_message = f"{lang_col} has more than {max_languages} values"

    def count_partition_ngrams(batches: Batches) -> Iterator[tuple]:
        # The last element holds the document count.
        totals = defaultdict(lambda: np.zeros(n_buckets + 1, np.int64))
        for batch in slice_batches(batches, 0):
            buckets, counts = grams.counts(batch[0])
            labels = batch[1].dictionary_encode()
            for index, language in enumerate(labels.dictionary.to_pylist()):
                row_mask = labels.indices.to_numpy() == index
                bucket_mask = np.repeat(row_mask, buckets.lengths)
                np.add.at(
                    totals[language], buckets.values[bucket_mask], counts[bucket_mask]
                )
                totals[language][-1] += row_mask.sum()
                if len(totals) > max_languages:
                    raise ValueError(error_message)
        for language, total in totals.items():
            nonzero_idx = np.flatnonzero(total)
            yield pa.repeat(language, len(nonzero_idx)), nonzero_idx, total[nonzero_idx]

    labelled_docs = docs.select(
        make_valid_utf8(column(text_col)).alias("text"),
        column(lang_col).cast("string").alias("lang"),
    ).dropna()
    bucket_counts = (
        map_batches(
            labelled_docs, count_partition_ngrams, "lang string, bucket int, n bigint"
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .limit(max_languages * (n_buckets + 1) + 1)
        .toArrow()
    )
    languages = sorted(bucket_counts["lang"].unique().to_pylist())
    if len(languages) > max_languages:
        raise ValueError(error_message)
    totals = np.zeros((len(languages), n_buckets + 1))
    lang_idx = pc.index_in(
        bucket_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    totals[lang_idx, bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    counts, n_docs = totals[:, :-1], totals[:, -1]
    probs = (1 - smoothing) * counts / counts.sum(
        axis=1, keepdims=True
    ) + smoothing / n_buckets
    log_probs = docs.sparkSession.sparkContext.broadcast(
        np.log(probs).astype(np.float32)
    )
    return LanguageModel(grams, languages, np.log(n_docs / n_docs.sum()), log_probs)
