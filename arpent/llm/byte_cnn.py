"""A small byte-level CNN for text quality classification, implemented in numpy.

Each text is split into overlapping chunks that cover it fully. Each chunk passes through a byte
embedding, a 1D convolution, max pooling and a hidden layer. The hidden activations are averaged
over all chunks to produce one probability per text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from arpent.llm.batches import to_flat_bytes, lengths_to_offsets, expand_runs
from arpent.llm.frames import sample_labelled_documents

CHUNK, OVERLAP = 128, 8
EMBEDDING, WIDTH, FILTERS, HIDDEN = 8, 4, 32, 32

# Used to pad texts that are shorter than one chunk.
_PADDING_ID = 256
_CHUNK_BATCH_SIZE = 64
_TEXTS_PER_STEP = 48
_CHUNKS_PER_TEXT = 3
_LEARNING_RATE = 0.02


class Network(NamedTuple):
    """The weights of the network."""

    embeddings: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, computed only from the full, untruncated text.

        Null or empty text is scored as one chunk of padding. Duplicate rows are each scored.
        """

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.predict(texts))

        return quality(text)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Predict a probability per text, processing chunks in mini-batches to bound memory use."""
        data, offsets = to_flat_bytes(texts)
        chunk_counts = _count_chunks(offsets)
        text_idx, chunk_idx = expand_runs(chunk_counts)
        chunk_logits = np.empty(len(text_idx))
        for start in range(0, len(text_idx), _CHUNK_BATCH_SIZE):
            batch = slice(start, start + _CHUNK_BATCH_SIZE)
            feature_maps = self._convolve(
                _extract_chunks(data, offsets, text_idx[batch], chunk_idx[batch])
            )
            chunk_logits[batch] = (
                self._hidden_units(feature_maps.max(axis=2).T) @ self.output
            )
        return _sigmoid(
            np.bincount(text_idx, chunk_logits, len(texts)) / chunk_counts
            + self.output_bias
        )

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean log loss, given the same number of chunks per text."""
        chunks_per_text = chunks.shape[1]
        chunks = chunks.reshape(-1, CHUNK)
        feature_maps = self._convolve(chunks)
        max_idx = feature_maps.argmax(axis=2).T
        pooled = feature_maps.max(axis=2).T
        hidden = self._hidden_units(pooled)
        logits = (hidden @ self.output).reshape(-1, chunks_per_text).mean(
            axis=1
        ) + self.output_bias
        grad_logits = np.repeat(
            (_sigmoid(logits) - labels) / len(chunks), chunks_per_text
        ).astype(hidden.dtype)

        grad_hidden = grad_logits[:, None] * self.output * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # With max pooling, gradients flow only to the bytes in each filter's argmax window.
        input_ids = sliding_window_view(chunks, WIDTH, axis=1)[
            np.arange(len(chunks))[:, None], max_idx
        ]
        inputs = self.embeddings.take(input_ids, axis=0).reshape(
            len(chunks), FILTERS, -1
        )
        grad_inputs = (grad_pooled[:, :, None] * self.filters).reshape(-1, EMBEDDING)
        return Network(
            np.stack(
                [
                    np.bincount(input_ids.ravel(), grad, _PADDING_ID + 1)
                    for grad in grad_inputs.T
                ],
                1,
            ),
            np.einsum("cf,cfi->fi", grad_pooled, inputs),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ hidden,
            grad_logits.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Embed and convolve the chunks into feature maps of shape (filter, chunk, position)."""
        embedded = self.embeddings.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[
            :, ::EMBEDDING
        ]
        feature_maps = self.filters @ windows.reshape(-1, WIDTH * EMBEDDING).T
        return feature_maps.reshape(FILTERS, len(chunks), -1)

    def _hidden_units(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def train_network(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 8_000,
    chunks_per_document: int = 12,
    steps: int = 600,
    seed: int = 0,
) -> Network:
    """Train on a sample of up to ``max_documents`` documents that have ``(doc_id, label)`` rows.

    Each document contributes ``chunks_per_document`` evenly spaced chunks, so the sample size does
    not depend on text length. Without labels, every text scores 0.5. Null ids, duplicate ids and
    ids with conflicting labels are excluded from training, and other columns are ignored.
    """

    @arrow_udf("array<smallint>")
    def sample_chunks_udf(texts: pa.Array) -> pa.Array:
        chunks = sample_chunks(texts, chunks_per_document)
        offsets = lengths_to_offsets(
            np.full(len(texts), chunks_per_document * CHUNK)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, chunks.ravel())

    sample_df = sample_labelled_documents(docs_df, labels_df, max_documents)
    table = sample_df.select(
        "doc_id", "label", sample_chunks_udf("text").alias("chunks")
    ).toArrow()
    table = table.sort_by("doc_id")
    chunks = table["chunks"].combine_chunks().flatten().to_numpy()
    chunks_by_text = chunks.reshape(-1, chunks_per_document, CHUNK)
    return fit(chunks_by_text, table["label"].to_numpy(), steps, seed)


def sample_chunks(texts: pa.Array, count: int) -> np.ndarray:
    """Sample ``count`` evenly spaced chunks from each text, repeating chunks for short texts."""
    data, offsets = to_flat_bytes(texts)
    text_idx, sample_idx = expand_runs(np.full(len(texts), count))
    chunk_idx = (2 * sample_idx + 1) * _count_chunks(offsets)[text_idx] // (2 * count)
    return _extract_chunks(data, offsets, text_idx, chunk_idx).reshape(
        len(texts), count, CHUNK
    )


def fit(chunks: np.ndarray, labels: np.ndarray, steps: int, seed: int) -> Network:
    """Train a new network with Adam on the output of :func:`sample_chunks`."""
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1) if len(labels) else ():
        text_idx = rng.integers(len(labels), size=_TEXTS_PER_STEP)
        chunk_idx = rng.integers(
            chunks.shape[1], size=(_TEXTS_PER_STEP, _CHUNKS_PER_TEXT)
        )
        grads = network.gradient(chunks[text_idx[:, None], chunk_idx], labels[text_idx])
        learning_rate = _LEARNING_RATE * min(step / 20, 1 - (step - 1) / steps)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= learning_rate * m / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return network


def init_network(rng: np.random.Generator) -> Network:
    """Initialize a network with random weights, except for zero biases and a zero output layer."""

    def random_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return Network(
        random_normal(0.5, _PADDING_ID + 1, EMBEDDING),
        random_normal((WIDTH * EMBEDDING) ** -0.5, FILTERS, WIDTH * EMBEDDING),
        random_normal(FILTERS**-0.5, FILTERS, HIDDEN),
        random_normal(0, HIDDEN),
        random_normal(0, HIDDEN),
        random_normal(0, 1),
    )


def _count_chunks(offsets: np.ndarray) -> np.ndarray:
    return np.maximum(-((OVERLAP - np.diff(offsets)) // (CHUNK - OVERLAP)), 1)


def _extract_chunks(
    data: np.ndarray, offsets: np.ndarray, text_idx: np.ndarray, chunk_idx: np.ndarray
) -> np.ndarray:
    """Return the input ids of the given chunks. A text's last chunk is aligned with its end."""
    text_starts = offsets[text_idx]
    text_ends = offsets[text_idx + 1]
    starts = np.maximum(
        np.minimum(text_starts + chunk_idx * (CHUNK - OVERLAP), text_ends - CHUNK),
        text_starts,
    )
    positions = starts[:, None] + np.arange(CHUNK)
    in_bounds = positions < text_ends[:, None]
    input_ids = np.full(positions.shape, _PADDING_ID, np.int16)
    input_ids[in_bounds] = data[positions[in_bounds]]
    return input_ids


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
