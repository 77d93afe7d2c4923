"""Supervised stemming: find the words that predict a label and decide which to reduce to a stem.

In inflected languages an insult has many forms, each too rare to learn from a few labelled texts.
Rare forms that share a predictive prefix are therefore mapped to one hash and share an embedding.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from sluiceway.llm.arrays import Ragged, mix64, lengths_to_offsets
from sluiceway.llm.words import ALPHANUMERIC, Words

_STEM_BYTES = (7, 6, 5, 4)
# Maximum forms of a stem counted per text, so that a single long text cannot dominate.
_FORMS_PER_TEXT = 3
# Words in at least this many texts are not stemmed, so benign ones do not inherit a stem's weight.
_COMMON_TEXTS = 6


@dataclass(frozen=True)
class Forms:
    """Word forms per text, stored as ``hashes`` and eight-byte prefixes (``heads``)."""

    hashes: Ragged
    heads: Ragged

    @classmethod
    def of(cls, batches: Iterable[pa.Array]) -> "Forms":
        hashes, prefixes, lengths = (
            [np.zeros(0, dtype)] for dtype in ("u8", "u8", "i8")
        )
        for texts in batches:
            words = Words.of(texts, ALPHANUMERIC)
            hashes.append(words.hashes().values)
            prefixes.append(words.heads())
            lengths.append(np.diff(words.offsets))
        offsets = lengths_to_offsets(np.concatenate(lengths))
        return cls(
            *(Ragged(np.concatenate(parts), offsets) for parts in (hashes, prefixes))
        )

    def take(self, rows: np.ndarray) -> "Forms":
        return Forms(self.hashes.take(rows), self.heads.take(rows))

    def once_per_text(self) -> "Forms":
        is_first = np.zeros(len(self.hashes.values), bool)
        for row, start in enumerate(self.hashes.offsets[:-1]):
            is_first[start + np.unique(self.hashes[row], return_index=True)[1]] = True
        return Forms(self.hashes.where(is_first), self.heads.where(is_first))

    def keys(self) -> Iterator[tuple[np.ndarray, Ragged]]:
        """Yield (eligible word mask, hashes) for whole words, then for stems of decreasing length."""
        yield np.ones(len(self.hashes.values), bool), self.hashes
        for n_bytes in _STEM_BYTES:
            has_suffix = self.heads.values >= 1 << 8 * n_bytes
            prefixes = self.heads.where(has_suffix)
            yield has_suffix, Ragged(
                mix64(prefixes.values & (1 << 8 * n_bytes) - 1), prefixes.offsets
            )


@dataclass(frozen=True)
class Evidence:
    """Sorted ``keys`` associated with label 1, and their smoothed log-odds ``ratios``.

    ``surprises`` holds significance scores, normalised so that about one of all observed keys
    would reach a score of 1 by chance.
    """

    keys: np.ndarray
    ratios: np.ndarray
    surprises: np.ndarray

    @classmethod
    def of(cls, keys: Ragged, labels: np.ndarray) -> "Evidence":
        """Score the keys of each text's distinct words. Empty unless both classes are present."""
        if not 0 < labels.sum() < len(labels):
            return cls(keys.values[:0], np.zeros(0), np.zeros(0))
        capped_keys = [_limit_keys_per_group(keys[row]) for row in range(len(keys))]
        vocabulary, key_counts = np.unique(
            np.concatenate(capped_keys), return_counts=True
        )
        positive_occurrences = np.concatenate(
            [text_keys for text_keys, label in zip(capped_keys, labels) if label]
        )
        positive_keys, n_positive = np.unique(positive_occurrences, return_counts=True)
        n_total = key_counts[np.searchsorted(vocabulary, positive_keys)]
        positive_rate = labels.mean()
        n_negative = n_total - n_positive
        ratios = np.log(
            (n_positive / positive_rate + 4) / (n_negative / (1 - positive_rate) + 4)
        )
        significance = n_positive * np.log(n_positive / (n_total * positive_rate))
        significance += n_negative * np.log(
            np.maximum(n_negative, 1) / (n_total * (1 - positive_rate))
        )
        is_positive = ratios > 0
        return cls(
            positive_keys[is_positive],
            ratios[is_positive],
            significance[is_positive] / np.log(len(key_counts) + 2),
        )

    def weights(self) -> np.ndarray:
        """Return the log-odds ratios, shrunk towards zero where significance is low."""
        return self.ratios * np.clip(2.5 * self.surprises - 1, 0, 1)


@dataclass(frozen=True)
class Stemmer:
    """Maps words to word or stem hashes (sorted ``keys``), chosen by priority score (``claims``)."""

    keys: np.ndarray
    claims: np.ndarray

    @classmethod
    def fit(cls, distinct_forms: Forms, labels: np.ndarray) -> "Stemmer":
        """Fit on word forms already deduplicated per text. Rare keys are scored by significance."""
        vocabulary, doc_freqs = np.unique(
            distinct_forms.hashes.values, return_counts=True
        )
        keys = [vocabulary[doc_freqs >= _COMMON_TEXTS]]
        scores = [np.full(len(keys[0]), np.inf)]
        for _, candidate_keys in distinct_forms.keys():
            evidence = Evidence.of(candidate_keys, labels)
            keys.append(evidence.keys[evidence.surprises > 1])
            scores.append(evidence.surprises[evidence.surprises > 1])
        keys, first_indices = np.unique(np.concatenate(keys), return_index=True)
        return cls(keys, np.concatenate(scores)[first_indices])

    def hashes(self, forms: Forms) -> Ragged:
        """Map each word to its top-scoring key (longest on ties), defaulting to its own hash."""
        hashes = forms.hashes.values.copy()
        best_scores = np.zeros(len(hashes))
        key_index = pd.Index(self.keys)
        key_scores = np.append(self.claims, 0)
        for has_key, keys in forms.keys():
            positions = np.flatnonzero(has_key)
            scores = key_scores[key_index.get_indexer(keys.values)]
            is_better = scores > best_scores[positions]
            hashes[positions[is_better]], best_scores[positions[is_better]] = (
                keys.values[is_better],
                scores[is_better],
            )
        return Ragged(hashes, forms.hashes.offsets)


def _limit_keys_per_group(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    within_limit = np.ones(len(keys), bool)
    within_limit[_FORMS_PER_TEXT:] = keys[_FORMS_PER_TEXT:] != keys[:-_FORMS_PER_TEXT]
    return keys[within_limit]
