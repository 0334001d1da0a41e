"""A small byte-level convolutional network for text classification, implemented in NumPy.

Each text is split into overlapping chunks so that every window of KERNEL_SIZE bytes is fully
contained in one. Learned filters are convolved over a chunk's byte embeddings. The activations are
max-pooled over segments of KERNEL_SIZE positions, and the top two are kept (k-max pooling;
Kalchbrenner et al., 2014). A hidden layer takes the top activation and an "echo" feature, which
measures how close the top two are and so detects repetition. That layer's output is averaged over
all chunks to produce one probability per text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from duetally.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    unpack_binary,
)

CHUNK_BYTES = 128
KERNEL_SIZE = 8
CHUNK_STRIDE = CHUNK_BYTES - KERNEL_SIZE
EMBEDDING_DIM = 6
N_FILTERS = 48
HIDDEN_DIM = 16

# The echo feature is 1 if a filter's top two activations are equal, and decays exponentially at
# this rate as they diverge.
ECHO_SHARPNESS = 100

# This byte never occurs in UTF-8.
PAD_BYTE = 0xFF

# Number of chunks convolved at once, small enough to keep their activations in the CPU cache.
_BLOCK_SIZE = 128

_BATCH_SIZE = 32
_LEARNING_RATE = 0.015


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into one or more padded chunks; return the chunks and per-text offsets."""
    utf8, offsets = unpack_binary(texts)
    counts = np.maximum(-(-np.diff(offsets) // CHUNK_STRIDE), 1)
    starts = np.repeat(offsets[:-1], counts) + concat_ranges(0, counts) * CHUNK_STRIDE
    chunks = sliding_window_view(np.pad(utf8, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    chunks[
        np.arange(CHUNK_BYTES) >= (np.repeat(offsets[1:], counts) - starts)[:, None]
    ] = PAD_BYTE
    return chunks, lengths_to_offsets(counts)


class Network(NamedTuple):
    """The network's weights, or arrays of the same shapes such as their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "Network":
        """Initialise random weights with a zeroed output layer, so every prediction is 0.5."""
        weights = (
            rng.normal(0, 0.3, (256, EMBEDDING_DIM)),
            rng.normal(
                0,
                (KERNEL_SIZE * EMBEDDING_DIM) ** -0.5,
                (KERNEL_SIZE * EMBEDDING_DIM, N_FILTERS),
            ),
            rng.normal(0, (2 * N_FILTERS) ** -0.5, (2 * N_FILTERS, HIDDEN_DIM)),
            np.zeros(HIDDEN_DIM),
            np.zeros(HIDDEN_DIM),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, chunks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        pooled = [
            _pool_features(self._responses(block).max(0))
            for block in _split_blocks(chunks)
        ]
        return self._combined(np.concatenate(pooled), offsets)[-1]

    def gradients(
        self, chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> "Network":
        """Compute the gradient of the mean cross-entropy loss over the texts."""
        pooled, peaks = zip(*map(self._pooled_with_peaks, _split_blocks(chunks)))
        pooled = np.concatenate(pooled)
        hidden, means, probabilities = self._combined(pooled, offsets)

        counts = np.diff(offsets)
        d_logits = (probabilities - labels) / len(labels)
        d_hidden = np.outer(np.repeat(d_logits / counts, counts), self.output) * (
            1 - hidden**2
        )
        d_top1, d_echo = np.hsplit(d_hidden @ self.hidden.T, 2)
        d_top2 = d_echo * pooled[:, N_FILTERS:] * ECHO_SHARPNESS
        d_peaks = np.stack([d_top2, d_top1 - d_top2], axis=1)

        # Pooling backpropagates a filter's gradient only to the bytes in its two peak windows.
        d_bytes = sum(
            map(_byte_gradients, _split_blocks(chunks), peaks, _split_blocks(d_peaks))
        )
        return Network(
            embedding=d_bytes.T @ self.filters.T.reshape(-1, EMBEDDING_DIM),
            filters=(d_bytes @ self.embedding).reshape(N_FILTERS, -1).T,
            hidden=pooled.T @ d_hidden,
            hidden_bias=d_hidden.sum(0),
            output=means.T @ d_logits,
            output_bias=d_logits.sum(keepdims=True),
        )

    def _pooled_with_peaks(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return pooled features and each filter's (second-highest, highest) positions per chunk."""
        activations = self._responses(chunks)
        segment_max = activations.max(0)
        chunk_ids = np.arange(len(chunks))[:, None, None]
        filter_ids = np.arange(N_FILTERS)
        pooled = _pool_features(segment_max)
        top_segments = segment_max.argmax(1, keepdims=True)
        phases = np.zeros(segment_max.shape, np.uint8)
        for phase in range(1, KERNEL_SIZE):
            np.maximum(
                phases,
                (activations[phase] == segment_max).view(np.uint8) * phase,
                out=phases,
            )
        segment_max[chunk_ids, top_segments, filter_ids] = -np.inf
        segment_ids = np.hstack([segment_max.argmax(1, keepdims=True), top_segments])
        return (
            pooled,
            chunk_ids * CHUNK_BYTES
            + segment_ids * KERNEL_SIZE
            + phases[chunk_ids, segment_ids, filter_ids],
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution activations, indexed by (phase, chunk, segment, filter).

        The position within a chunk is segment * KERNEL_SIZE + phase. Windows of the same phase are
        contiguous, so they reshape to a matrix without a copy. Each chunk's last window would
        cross into the next chunk and is dropped.
        """
        embedded = self.embedding.take(np.pad(chunks.ravel(), (0, KERNEL_SIZE)), axis=0)
        activations = np.empty(
            (KERNEL_SIZE, chunks.size // KERNEL_SIZE, N_FILTERS), embedded.dtype
        )
        for phase in range(KERNEL_SIZE):
            windows = embedded[phase : phase + chunks.size].reshape(
                -1, KERNEL_SIZE * EMBEDDING_DIM
            )
            np.matmul(windows, self.filters, out=activations[phase])
        return activations.reshape(
            KERNEL_SIZE, len(chunks), CHUNK_BYTES // KERNEL_SIZE, N_FILTERS
        )[:, :, :-1]

    def _combined(
        self, pooled: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        hidden = np.tanh(pooled @ self.hidden + self.hidden_bias).astype(np.float64)
        means = row_sums(hidden, offsets) / np.diff(offsets)[:, None]
        return (
            hidden,
            means,
            (1 + np.tanh((means @ self.output + self.output_bias) / 2)) / 2,
        )


def _split_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _BLOCK_SIZE] for start in range(0, len(rows), _BLOCK_SIZE)
    ]


def _byte_gradients(
    chunks: np.ndarray, peaks: np.ndarray, d_peaks: np.ndarray
) -> np.ndarray:
    """Sum the peak gradients by filter, window offset and byte value."""
    filter_offsets = np.arange(N_FILTERS) * 256
    weights = d_peaks.ravel()
    bins_by_offset = (
        filter_offsets + chunks.ravel()[offset:].take(peaks)
        for offset in range(KERNEL_SIZE)
    )
    sums = [
        np.bincount(bins.ravel(), weights, N_FILTERS * 256).reshape(N_FILTERS, 256)
        for bins in bins_by_offset
    ]
    return np.hstack(sums).reshape(N_FILTERS * KERNEL_SIZE, 256)


def _pool_features(segment_max: np.ndarray) -> np.ndarray:
    """Return, per chunk, the filters' top activations concatenated with their echo features."""
    top1 = top2 = np.full_like(segment_max[:, 0], -np.inf)
    for activations in segment_max.swapaxes(0, 1):
        top2 = np.maximum(top2, np.minimum(top1, activations))
        top1 = np.maximum(top1, activations)
    return np.hstack([top1, np.exp(ECHO_SHARPNESS * (top2 - top1))])


def trained(
    chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> Network:
    """Train a network with Adam (Kingma and Ba, 2015) on class-balanced mini-batches.

    After training, the smoothed prior log-odds are added to the output bias to correct for the
    balancing. If either class has no examples, the network predicts that prior for every text.
    """
    rng = np.random.default_rng(seed)
    network = Network.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in network]
    for step in range(1, steps + 1 if all(map(len, class_indices)) else 0):
        batch_indices = np.concatenate(
            [rng.choice(indices, _BATCH_SIZE // 2) for indices in class_indices]
        )
        counts = offsets[batch_indices + 1] - offsets[batch_indices]
        batch = chunks[concat_ranges(offsets[batch_indices], counts)]
        gradients = network.gradients(
            batch, lengths_to_offsets(counts), labels[batch_indices]
        )
        lr = _LEARNING_RATE * min(1, 2 - 2 * step / steps)
        for weight, gradient, (exp_avg, exp_avg_sq) in zip(network, gradients, moments):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            weight -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
    network.output_bias[0] += np.log(
        (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    )
    return network
