"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks, and each filter is convolved and max-pooled per chunk.
The results are mean- and max-pooled across chunks and fed to a logistic output layer, so the model
captures both how prevalent a feature is in the text and whether it occurs at all.
"""

import json
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidemill.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)

CHUNK_BYTES = 256
CHUNK_OVERLAP = 16

_PAD_ID = 256
_CHUNKS_IN_CACHE = 32
_FEATURE_BYTES = 1 << 20
_NEWTON_STEPS = 40


class _Chunks(NamedTuple):
    """A batch of chunked texts: one row of token IDs per chunk, and the chunk count per text."""

    symbols: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Chunks":
        data, offsets = flatten_bytes(texts)
        stride = CHUNK_BYTES - CHUNK_OVERLAP
        last_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        counts = -(-last_starts // stride) + 1
        # Align the last chunk with the end of the text so that only short texts need padding.
        chunk_indices = concat_ranges(np.zeros_like(counts), counts)
        starts = np.minimum(chunk_indices * stride, last_starts.repeat(counts))
        padded = np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)])
        windows = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)
        token_ids = windows[starts + offsets[:-1].repeat(counts)].astype(np.uint16)
        token_ids[
            np.arange(CHUNK_BYTES) >= np.diff(offsets).repeat(counts)[:, None]
        ] = _PAD_ID
        return cls(token_ids, counts)


@dataclass(frozen=True)
class ByteConvNet:
    """A byte-level CNN: ``filters`` indexed by (offset, token ID, filter), plus an output layer."""

    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, count: int, width: int, rng: np.random.Generator
    ) -> "ByteConvNet":
        """Initialize a model with ``count`` random filters. It predicts 0.5 for every text."""
        filters = rng.normal(0, 0.05, (width, _PAD_ID + 1, count)).astype(np.float32)
        return cls(filters, np.zeros(2 * count), np.zeros(1))

    @classmethod
    def from_json(cls, text: str) -> "ByteConvNet":
        """Deserialize a model saved with ``to_json``. Its scores match the original exactly."""
        params = json.loads(text).items()
        return cls(
            **{name: np.array(array["values"], array["type"]) for name, array in params}
        )

    def to_json(self) -> str:
        """Serialize the weights to JSON so that a trained model can be reused on other corpora."""
        return json.dumps(
            asdict(self),
            default=lambda array: {"type": array.dtype.name, "values": array.tolist()},
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Null text is treated as empty."""
        return self._output(self.features(texts))

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return each text's pooled feature vector, the input to the output layer."""
        pooled = [np.empty((0, len(self.weights)))]
        for batch_slice in slice_by_size(
            np.diff(flatten_bytes(texts)[1]), _FEATURE_BYTES
        ):
            chunks = _Chunks.of(texts[batch_slice])
            chunk_maxima = [
                self._responses(part).max(axis=0) for part in self._cache_sized(chunks)
            ]
            pooled.append(_pool(np.concatenate(chunk_maxima), chunks.counts))
        return np.concatenate(pooled)

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean log loss gradients with respect to ``filters``, ``weights`` and ``bias``."""
        chunks = _Chunks.of(texts)
        max_positions = [
            self._responses(part).argmax(axis=0) for part in self._cache_sized(chunks)
        ]
        width, _, num_filters = self.filters.shape
        shifts = np.arange(width)[:, None, None]
        chunk_indices = np.arange(len(chunks.symbols))[:, None]
        active_indices = (
            shifts,
            chunks.symbols[chunk_indices, np.concatenate(max_positions) + shifts],
            np.arange(num_filters),
        )
        chunk_maxima = self.filters[active_indices].sum(axis=0).clip(min=0)
        features = _pool(chunk_maxima, chunks.counts)
        grad_logits = (self._output(features) - labels) / len(labels)

        text_indices = np.arange(len(labels)).repeat(chunks.counts)
        is_max = chunk_maxima == features[text_indices, num_filters:]
        tie_counts = np.add.reduceat(
            is_max, lengths_to_offsets(chunks.counts)[:-1], dtype=np.int64
        )
        grad_mean = self.weights[:num_filters] / chunks.counts[text_indices, None]
        grad_maxima = grad_logits[text_indices, None] * (
            grad_mean + self.weights[num_filters:] * is_max / tie_counts[text_indices]
        )
        grad_filters = np.zeros(self.filters.shape)
        np.add.at(
            grad_filters,
            active_indices,
            np.broadcast_to(grad_maxima * (chunk_maxima > 0), active_indices[1].shape),
        )
        return [grad_filters, grad_logits @ features, grad_logits.sum(keepdims=True)]

    @staticmethod
    def _cache_sized(chunks: _Chunks) -> list[np.ndarray]:
        return np.array_split(
            chunks.symbols, len(chunks.symbols) // _CHUNKS_IN_CACHE + 1
        )

    def _responses(self, token_ids: np.ndarray) -> np.ndarray:
        """Return (position, chunk, filter) feature maps. Convolving one-hot bytes needs only lookups."""
        by_position = np.ascontiguousarray(token_ids.T, np.intp)
        num_positions = CHUNK_BYTES - len(self.filters) + 1
        feature_maps = self.filters[0].take(by_position[:num_positions], axis=0)
        for shift in range(1, len(self.filters)):
            feature_maps += self.filters[shift].take(
                by_position[shift : shift + num_positions], axis=0
            )
        return feature_maps

    def _output(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((features * self.weights).sum(axis=1) + self.bias)


def train(
    texts: pa.Array,
    labels: np.ndarray,
    *,
    num_filters: int = 24,
    width: int = 5,
    steps: int = 300,
    batch_size: int = 32,
    learning_rate: float = 0.03,
    weight_decay: float = 0.1,
    seed: int = 0,
) -> ByteConvNet:
    """Train a model deterministically. Empty input returns an untrained model.

    The filters are trained with AdamW on roughly class-balanced batches, with the learning rate
    decaying linearly to zero. The output layer is then fitted exactly on the original, unbalanced
    label distribution.
    """
    rng = np.random.default_rng(seed)
    model = ByteConvNet.untrained(num_filters, width, rng)
    if not len(labels):
        return model
    sample_weights = labels / (labels.sum() + 1) + (1 - labels) / (
        (1 - labels).sum() + 1
    )
    params = [model.filters, model.weights, model.bias]
    moments = [np.zeros((2, *param.shape)) for param in params]
    for step in range(1, steps + 1):
        batch = rng.choice(
            len(labels), batch_size, p=sample_weights / sample_weights.sum()
        )
        grads = model.gradients(texts.take(batch), labels[batch])
        for param, grad, (exp_avg, exp_avg_sq) in zip(params, grads, moments):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            direction = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-4)
            )
            param -= (
                learning_rate
                * (1 - (step - 1) / steps)
                * (direction + weight_decay * param)
            )
    return ByteConvNet(
        model.filters, *_fit_logistic_regression(model.features(texts), labels)
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and bias by Newton's method, with a unit L2 penalty on standardized features."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    inputs = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    coefs = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(inputs @ coefs)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + np.eye(len(coefs))
        step = np.linalg.solve(hessian, inputs.T @ (probs - labels) + coefs)
        coefs -= step / max(1.0, np.linalg.norm(step))
    weights = coefs[:-1] / scale
    return weights, coefs[-1:] - mean @ weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _pool(chunk_maxima: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Apply ReLU to the per-chunk maxima, then mean- and max-pool them for each text."""
    activations = np.maximum(chunk_maxima, 0).astype(np.float64)
    starts = lengths_to_offsets(counts)[:-1]
    means = np.add.reduceat(activations, starts) / counts[:, None]
    return np.hstack([means, np.maximum.reduceat(activations, starts)])
