"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks, which are embedded, convolved and max-pooled per filter. The chunk
activations are then mean-pooled to capture text-wide features and max-pooled to capture features that occur
anywhere in the text. A logistic output layer combines both into one probability.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardlake.llm.batches import group_offsets

CHUNK_BYTES = 128
FILTER_BYTES = 6

# Pads texts that are shorter than one chunk. This byte never occurs in valid UTF-8.
_PAD_BYTE = b"\xff"

# Sized so that a batch's feature maps fit in the CPU cache.
_CHUNK_BATCH_SIZE = 32

_TEXTS_PER_STEP = 32
_CHUNKS_PER_TEXT = 6


class Network(NamedTuple):
    """The learned weights. Gradients use the same structure."""

    embedding: np.ndarray
    filters: np.ndarray
    thresholds: np.ndarray
    combination: np.ndarray
    intercept: np.ndarray


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split text into overlapping chunks that cover every `FILTER_BYTES` window. The last chunk is end-aligned."""
    data = np.frombuffer(text.ljust(CHUNK_BYTES, _PAD_BYTE), np.uint8)
    last_start = len(data) - CHUNK_BYTES
    return sliding_window_view(data, CHUNK_BYTES)[
        [*range(0, last_start, CHUNK_BYTES - FILTER_BYTES + 1), last_start]
    ]


def predict(network: Network, texts: Sequence[np.ndarray]) -> np.ndarray:
    """Return the probability of label 1 for each chunked text."""
    chunks = np.concatenate(texts)
    batches = (
        chunks[start : start + _CHUNK_BATCH_SIZE]
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
    )
    chunk_maxima = np.concatenate(
        [_convolve(network, batch).max(axis=0) for batch in batches]
    )
    return _probabilities(
        network,
        _pool_features(network, chunk_maxima, np.array([len(text) for text in texts]))[
            1
        ],
    )


def train(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    steps: int,
    seed: int,
    n_filters: int = 32,
    embed_dim: int = 8,
) -> Network:
    """Minimise the cross-entropy loss with Adam. With no training texts, the network always predicts 0.5.

    Each step samples a few random chunks from each text in the mini-batch. This prevents overfitting to individual
    texts and simulates short texts, which are rare.
    """
    rng = np.random.default_rng(seed)
    network = _init_network(rng, n_filters, embed_dim)
    if not len(texts):
        return network
    first_chunks = np.stack([text[0] for text in texts[:256]])
    network.thresholds[:] = np.quantile(
        _convolve(network, first_chunks).max(axis=0), 0.01, axis=0
    )
    # Max-pooled features grow with text length, so their weights use a lower learning rate than mean-pooled ones.
    learning_rates = Network(
        0.01, 0.01, 0.01, np.repeat([0.03, 0.003], n_filters), 0.03
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(texts), size=_TEXTS_PER_STEP)
        batch = [
            rng.permutation(texts[index])[: 1 + rng.integers(_CHUNKS_PER_TEXT)]
            for index in batch_indices
        ]
        grads = compute_gradients(network, batch, labels[batch_indices])
        lr_decay = 1 - (step - 1) / steps
        for weights, grad, lr, m, v in zip(
            network, grads, learning_rates, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= (
                lr_decay
                * lr
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return network


def compute_gradients(
    network: Network, texts: Sequence[np.ndarray], labels: np.ndarray
) -> Network:
    """Backpropagate the mean cross-entropy loss. Gradients flow only through each filter's argmax in a chunk."""
    chunks = np.concatenate(texts)
    counts = np.array([len(text) for text in texts])
    feature_maps = _convolve(network, chunks)
    max_indices = feature_maps.argmax(axis=0)
    hidden, features = _pool_features(
        network, np.take_along_axis(feature_maps, max_indices[None], axis=0)[0], counts
    )
    d_logits = (_probabilities(network, features) - labels) / len(texts)

    text_ids = np.repeat(np.arange(len(texts)), counts)
    w_mean, w_max = np.split(network.combination, 2)
    is_max = hidden == np.split(features, 2, axis=1)[1][text_ids]
    n_max = np.add.reduceat(is_max, group_offsets(counts)[:-1], dtype=int)
    d_conv = (
        d_logits[text_ids, None]
        * (w_mean / counts[text_ids, None] + w_max * is_max / n_max[text_ids])
        * (hidden > 0)
    )

    windows = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
        np.arange(len(chunks))[:, None], max_indices
    ]
    d_filters = np.einsum(
        "cf,cfw->wf", d_conv, network.embedding[windows].reshape(*d_conv.shape, -1)
    )
    d_windows = (d_conv[:, :, None] * network.filters.T).reshape(windows.size, -1)
    d_embedding = np.stack(
        [np.bincount(windows.ravel(), column, 256) for column in d_windows.T], axis=1
    )
    return Network(
        d_embedding,
        d_filters,
        -d_conv.sum(axis=0),
        d_logits @ features,
        d_logits.sum(keepdims=True),
    )


def _init_network(rng: np.random.Generator, n_filters: int, embed_dim: int) -> Network:
    """Randomly initialise the network. Bytes in one Unicode category get similar embeddings to aid generalisation."""
    byte_categories = [
        unicodedata.category(chr(byte)) if byte < 128 else "Ll" for byte in range(256)
    ]
    categories, category_ids = np.unique(byte_categories, return_inverse=True)
    embedding = rng.normal(0, 1, (len(categories), embed_dim))[
        category_ids
    ] + rng.normal(0, 0.5, (256, embed_dim))
    filters = rng.normal(
        0, (FILTER_BYTES * embed_dim) ** -0.5, (FILTER_BYTES * embed_dim, n_filters)
    )
    weights = (
        embedding,
        filters,
        np.zeros(n_filters),
        np.zeros(2 * n_filters),
        np.zeros(1),
    )
    return Network(*(array.astype(np.float32) for array in weights))


def _convolve(network: Network, chunks: np.ndarray) -> np.ndarray:
    """Return the feature maps, with shape (positions, chunks, filters)."""
    window_size = len(network.filters)
    embed_dim = network.embedding.shape[1]
    embedded = network.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, window_size, axis=1)[
        :, ::embed_dim
    ].transpose(1, 0, 2)
    return (
        np.ascontiguousarray(windows).reshape(-1, window_size) @ network.filters
    ).reshape(*windows.shape[:2], -1)


def _pool_features(
    network: Network, chunk_maxima: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-chunk ReLU activations and each text's concatenated mean- and max-pooled features."""
    hidden = np.maximum(chunk_maxima - network.thresholds, 0).astype(float)
    starts = group_offsets(counts)[:-1]
    return hidden, np.hstack(
        [
            np.add.reduceat(hidden, starts) / counts[:, None],
            np.maximum.reduceat(hidden, starts),
        ]
    )


def _probabilities(network: Network, features: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((features @ network.combination + network.intercept) / 2)
