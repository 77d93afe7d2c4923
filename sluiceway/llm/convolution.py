"""A small text CNN over hashed words, implemented and trained in NumPy."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sluiceway.llm.arrays import (
    Ragged,
    mix64,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
)
from sluiceway.llm.stems import Evidence

_BATCH_TEXTS, _BATCH_WORDS = 32, 1 << 16
# Slope for negative activations. Without it, a text with no known words would yield no gradient.
_LEAKY_RELU_SLOPE = 0.1


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    Each word is hashed to two of ``2 ** bits`` embedding rows, which receive the same gradient. Its
    vector takes the value closer to zero in each dimension, or zero if the signs differ, so a hash
    collision in one row does not conflate two words. There are ``n_filters`` filters for each of
    the ``widths``. K-max pooling keeps the top ``n_maxima`` activations per filter, which
    distinguishes multiple insults from a single isolated word.
    """

    bits: int = 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    n_filters: int = 4
    n_maxima: int = 3
    epochs: int = 4
    min_steps: int = 300
    learning_rate: float = 0.1
    embedding_rate: float = 0.02
    seed: int = 0


@dataclass
class TextCNN:
    """Model weights. Narrower filters are zero-padded to the maximum filter width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray

    def margins(self, words: Ragged) -> np.ndarray:
        """Return the log-odds for each text, given its word hashes."""
        return _ForwardPass(self, words).margins

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the two embedding row indices of each word, with shape ``(2, n_words)``."""
        halves = np.stack([hashes, hashes >> np.uint64(32)]).view(np.int64)
        return halves & (len(self.embeddings) - 1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def train_network(
    words: Ragged, labels: np.ndarray, evidence: Evidence, settings: NetworkSettings
) -> TextCNN:
    """Minimise log loss with AdaGrad. With fewer than two classes, predict the base rate.

    Max pooling only backpropagates to the words it selects, so a randomly initialised model would
    overfit to rare words. The first dimension of each word's embedding is therefore initialised
    from its ``evidence`` weight.
    """
    rng = np.random.default_rng(settings.seed)
    widths = np.repeat(settings.widths, settings.n_filters)
    filter_mask = (np.arange(widths.max()) < widths[:, None])[:, :, None]
    filters = rng.normal(0, 0.1, (len(widths), widths.max(), settings.dimensions))
    filters[:, :, 0] += 1 / widths[:, None]
    network = TextCNN(
        np.zeros((1 << settings.bits, settings.dimensions), np.float32),
        (filters * filter_mask).astype(np.float32),
        -rng.uniform(0, 1 / widths).astype(np.float32),
        np.full((settings.n_maxima, len(widths)), 0.1),
        np.log([(labels.sum() + 0.5) / ((1 - labels).sum() + 1)]),
    )
    if not 0 < labels.sum() < len(labels):
        return network
    for rows in network.rows_of(evidence.keys):
        np.maximum.at(network.embeddings[:, 0], rows, evidence.weights())

    dense_params = [
        network.filters,
        network.filter_biases,
        network.head,
        network.head_bias,
    ]
    accumulators = [np.full_like(weights, 1e-2) for weights in dense_params]
    row_accumulators = np.full((len(network.embeddings), 1), 1e-3, np.float32)
    costs = np.maximum(words.lengths, _BATCH_WORDS // _BATCH_TEXTS)
    n_epochs = n_steps = 0
    while n_epochs < settings.epochs or n_steps < settings.min_steps:
        order = rng.permutation(len(labels))
        for batch in slice_by_weight(costs[order], _BATCH_WORDS):
            forward = _ForwardPass(network, words.take(order[batch]))
            gradients, rows, row_gradients = forward.gradients(labels[order[batch]])
            gradients[0] *= filter_mask
            for weights, accumulator, gradient in zip(
                dense_params, accumulators, gradients
            ):
                accumulator += gradient**2
                weights -= settings.learning_rate * gradient / np.sqrt(accumulator)
            row_accumulators[rows] += (row_gradients**2).sum(axis=1, keepdims=True)
            row_updates = row_gradients / np.sqrt(row_accumulators[rows])
            network.embeddings[rows] -= settings.embedding_rate * row_updates
            n_steps += 1
        n_epochs += 1
    return network


def get_deduplicated_indices(words: Ragged, labels: np.ndarray) -> np.ndarray:
    """Return the first row index for each combination of label and word 5-gram MinHash.

    Without deduplication, thousands of near-duplicates of one text would bias each of its rare
    words towards its label.
    """

    def compute_minhash(row: int) -> int:
        ngram_hashes = words[row]
        for _ in range(min(4, len(ngram_hashes) - 1)):
            ngram_hashes = mix64(ngram_hashes[:-1]) + ngram_hashes[1:]
        return int(ngram_hashes.min()) if len(ngram_hashes) else 0

    first_rows = {}
    for row, label in enumerate(labels.tolist()):
        first_rows.setdefault((label, compute_minhash(row)), row)
    return np.array(list(first_rows.values()), np.int64)


class _ForwardPass:
    """A forward pass over a batch of texts that caches intermediates for backpropagation."""

    def __init__(self, network: TextCNN, words: Ragged):
        n_filters, width, dimensions = network.filters.shape
        self.network = network
        self.rows = network.rows_of(words.values)
        # Pad each text so that no window spans two texts and an empty text still has one window.
        padded_lengths = words.lengths + max(1, width - 1)
        starts = lengths_to_offsets(padded_lengths)
        self.word_at = np.full(starts[-1] + width - 1, -1)
        self.word_at[concat_ranges(starts[:-1], words.lengths)] = np.arange(
            len(words.values)
        )
        vectors = np.zeros((len(words.values) + 1, dimensions), np.float32)
        emb_a, emb_b = network.embeddings.take(self.rows, axis=0)
        np.minimum(
            np.maximum(emb_a, np.minimum(emb_b, 0)),
            np.maximum(emb_b, 0),
            out=vectors[:-1],
        )
        flat_inputs = vectors.take(self.word_at, axis=0).ravel()
        self.windows = sliding_window_view(flat_inputs, width * dimensions)[
            ::dimensions
        ].copy()
        feature_maps = network.filters.reshape(n_filters, -1) @ self.windows.T
        feature_maps += network.filter_biases[:, None]

        self.pooled = np.zeros((*network.head.shape, len(words)), np.float32)
        self.places = np.zeros(self.pooled.shape, np.int64)
        filter_idx = np.arange(n_filters)[:, None]
        spans = np.column_stack(
            [starts[:-1], starts[:-1] + words.lengths.clip(1)]
        ).tolist()
        for maxima, positions in zip(self.pooled, self.places):
            for text_idx, (start, end) in enumerate(spans):
                positions[:, text_idx] = feature_maps[:, start:end].argmax(axis=1)
            positions += starts[:-1]
            # Fall back to a padding window when a text has too few windows.
            selected = feature_maps[filter_idx, positions]
            exhausted = selected == -np.inf
            positions[exhausted] = len(self.windows) - 1
            selected = np.where(exhausted, network.filter_biases[:, None], selected)
            maxima[:] = np.maximum(selected, _LEAKY_RELU_SLOPE * selected)
            feature_maps[filter_idx, positions] = -np.inf
        self.margins = (network.head[:, :, None] * self.pooled).sum(
            axis=(0, 1)
        ) + network.head_bias

    def gradients(
        self, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Returns the dense weight gradients, the indices of the embedding rows used, and the
        gradients of those rows.
        """
        network = self.network
        _, width, dimensions = network.filters.shape
        errors = (sigmoid(self.margins) - labels) / len(labels)
        slopes = (self.pooled > 0) + _LEAKY_RELU_SLOPE * (self.pooled < 0)
        pool_grads = network.head[:, :, None] * errors * slopes
        idx = self.places
        dense_grads = [
            np.einsum("kft,kftx->fx", pool_grads, self.windows[idx]).reshape(
                -1, width, dimensions
            ),
            pool_grads.sum(axis=(0, 2)),
            self.pooled @ errors,
            errors.sum(keepdims=True),
        ]
        words = self.word_at[idx[..., None] + np.arange(width)]
        word_grads = (pool_grads[..., None, None] * network.filters[:, None])[
            words >= 0
        ]
        rows, inverse = np.unique(
            self.rows[:, words[words >= 0]].ravel(), return_inverse=True
        )
        row_grads = np.zeros((len(rows), dimensions))
        np.add.at(row_grads, inverse, np.concatenate([word_grads, word_grads]))
        return dense_grads, rows, row_grads
