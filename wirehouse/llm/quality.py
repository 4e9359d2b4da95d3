"""Score text quality with a small byte-level convolutional network.

Each text is split into overlapping chunks. The byte embeddings of each chunk pass through a
convolution, max pooling and a hidden layer. The hidden activations are then mean- and max-pooled
across chunks to produce one probability. Inference runs in Spark on every document, and training
uses a sample of documents. Neither truncates the text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from wirehouse.llm import ragged
from wirehouse.llm.frames import map_texts
from wirehouse.llm.training import (
    Adam,
    binary_labels,
    sample_by_id,
    sigmoid,
    join_texts,
)

CHUNK_BYTES = 256
CHUNK_OVERLAP = 16
EMBEDDING_SIZE = 8
FILTERS = 32
FILTER_WIDTH = 6
FILTER_STRIDE = 2
HIDDEN_UNITS = 16

MAX_TRAINING_ROWS = 8_000
TRAINING_STEPS = 600

_BATCH_ROWS = 24
_LEARNING_RATE = 0.01
_CHUNKS_PER_BLOCK = 32


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into byte chunks. Return a matrix with one row per chunk, and per-text offsets.

    Chunks are evenly spaced from the first byte to the last. A text shorter than one chunk is
    repeated to fill it, and an empty text yields a chunk of zeros.
    """
    data, offsets = ragged.encode_utf8(texts)
    sizes = np.diff(offsets)
    max_starts = np.maximum(sizes - CHUNK_BYTES, 0)
    chunk_counts = 1 + -(-max_starts // (CHUNK_BYTES - CHUNK_OVERLAP))
    doc_indices = ragged.segment_ids(chunk_counts)
    steps = np.maximum(chunk_counts - 1, 1)
    starts = (
        offsets[doc_indices]
        + ragged.segment_positions(chunk_counts)
        * max_starts[doc_indices]
        // steps[doc_indices]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    short_indices = np.flatnonzero(sizes[doc_indices] < CHUNK_BYTES)
    short_sizes = sizes[doc_indices[short_indices], None]
    wrap_indices = np.arange(CHUNK_BYTES) % np.maximum(short_sizes, 1)
    chunks[short_indices] = np.take_along_axis(
        chunks[short_indices], wrap_indices, axis=1
    ) * (short_sizes > 0)
    return chunks, ragged.lengths_to_offsets(chunk_counts)


def _blocks(by_chunk: np.ndarray) -> list[np.ndarray]:
    """Split rows into small blocks to bound memory: convolution needs about 150x a chunk's size."""
    return np.split(
        by_chunk, range(_CHUNKS_PER_BLOCK, len(by_chunk), _CHUNKS_PER_BLOCK)
    )


def _convolution_windows(chunks: np.ndarray) -> np.ndarray:
    """Return the strided byte windows, with shape (positions, chunks, filter width)."""
    return sliding_window_view(chunks, FILTER_WIDTH, axis=1)[
        :, ::FILTER_STRIDE
    ].transpose(1, 0, 2)


class QualityModel(NamedTuple):
    """The parameters of the network."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is treated as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(*_chunk_texts(texts)))

        return map_texts(text, lambda: score_batch, "double")

    def probabilities(self, chunks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the forward pass on chunked texts and return one probability per text."""
        pooled = np.concatenate(
            [self._responses(block).max(axis=0) for block in _blocks(chunks)]
        )
        doc_features = _mean_max_pool(self._described(pooled), offsets)
        return sigmoid(doc_features.astype(np.float64) @ self.output + self.output_bias)

    def gradients(
        self, chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple:
        """Compute the gradients of the batch's mean log loss, in parameter order."""
        block_outputs = zip(*map(self._peaks, _blocks(chunks)), strict=True)
        max_positions, pooled = map(np.concatenate, block_outputs)
        activations = self._described(pooled)
        doc_features = _mean_max_pool(activations, offsets)
        grad_logits = (
            sigmoid(doc_features @ self.output + self.output_bias) - labels
        ) / len(labels)

        chunk_counts = np.diff(offsets)
        doc_indices = ragged.segment_ids(chunk_counts)
        mean_weights, max_weights = np.split(self.output, 2)
        is_maximum = activations == doc_features[doc_indices, HIDDEN_UNITS:]
        grad_hidden = (
            mean_weights / chunk_counts[doc_indices, None] + max_weights * is_maximum
        )
        grad_hidden *= grad_logits[doc_indices, None] * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T

        grad_embedding = np.zeros(self.embedding.shape)
        grad_filters = np.zeros(self.filters.shape)
        for block in zip(
            *map(_blocks, (chunks, max_positions, grad_pooled)), strict=True
        ):
            block_grad_embedding, block_grad_filters = self._filter_gradients(*block)
            grad_embedding += block_grad_embedding
            grad_filters += block_grad_filters
        return (
            grad_embedding,
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ doc_features,
            grad_logits.sum(keepdims=True),
        )

    def _peaks(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        feature_maps = self._responses(chunks)
        pooled = feature_maps.max(axis=0)
        return (feature_maps == pooled).argmax(axis=0), pooled

    def _filter_gradients(
        self, chunks: np.ndarray, max_positions: np.ndarray, grad_pooled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # With max pooling, only each filter's argmax window contributes to the loss.
        window_bytes = (
            _convolution_windows(chunks)[max_positions, np.arange(len(chunks))[:, None]]
            .ravel()
            .astype(int)
        )
        window_inputs = self.embedding.take(window_bytes, axis=0).reshape(
            len(chunks), FILTERS, -1
        )
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embedding = [
            np.bincount(window_bytes, column, 256) for column in grad_inputs.T
        ]
        return np.stack(grad_embedding, axis=1), np.einsum(
            "cfi,cf->if", window_inputs, grad_pooled
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        inputs = self.embedding.take(_convolution_windows(chunks), axis=0)
        feature_maps = inputs.reshape(-1, len(self.filters)) @ self.filters
        return feature_maps.reshape(-1, len(chunks), FILTERS)

    def _described(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def _mean_max_pool(activations: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    mean = np.add.reduceat(activations, offsets[:-1]) / np.diff(offsets)[:, None]
    return np.hstack([mean, np.maximum.reduceat(activations, offsets[:-1])])


def init_model(seed: int = 0) -> QualityModel:
    """Initialize a network with random weights and a zero output layer, so every score is 0.5."""
    rng = np.random.default_rng(seed)
    fan_in = FILTER_WIDTH * EMBEDDING_SIZE
    params = (
        rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
        rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
        rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
        np.full(HIDDEN_UNITS, 0.5),
        np.zeros(2 * HIDDEN_UNITS),
        np.zeros(1),
    )
    return QualityModel(*(param.astype(np.float32) for param in params))


def _train(sample: pa.Table, steps: int, seed: int) -> QualityModel:
    model = init_model(seed)
    if not sample.num_rows:
        return model
    labels = sample["label"].to_numpy()
    texts = sample["text"]
    optimizer = Adam(model)
    rng = np.random.default_rng(seed)
    for step in range(steps):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        chunks, offsets = _chunk_texts(
            pa.array([texts[i].as_py() for i in batch_indices])
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / steps))
        optimizer.step(
            model.gradients(chunks, offsets, labels[batch_indices]), learning_rate
        )
    return model


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_training_rows: int = MAX_TRAINING_ROWS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on the `docs` labelled 0 or 1 in `labels`.

    At most `max_training_rows` documents are sampled, and their full texts are collected to the
    driver for training. Null labels and IDs are ignored, and rows are deduplicated by ID. With no
    labelled documents, every score is 0.5.
    """
    sampled_labels = sample_by_id(
        binary_labels(labels, label_column, id_column), max_training_rows
    )
    sample = join_texts(sampled_labels, docs, id_column, text_column).dropDuplicates(
        ["id"]
    )
    return _train(sample.toArrow().sort_by("id"), steps, seed)
