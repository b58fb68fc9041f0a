"""A small byte-level convolutional network: an embedding, filters of several widths, max pooling and a softmax
(based on Kim, "Convolutional neural networks for sentence classification", 2014)."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FILTER_WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

# All filters are columns of one matrix; the mask keeps the unused weights of narrower filters at 0.
_FILTER_MASK = np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[
    :, None
] < EMBEDDING_SIZE * np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)

# Inference batch size, small enough for the activations to fit in the CPU cache.
_BATCH_SIZE = 16


@dataclass(frozen=True)
class ByteNetwork:
    """A CNN classifier for byte windows, given as the rows of a matrix."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, n_classes: int, rng: np.random.Generator) -> "ByteNetwork":
        n_filters = _FILTER_MASK.shape[1]
        params = (
            rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
            rng.normal(0, 1, _FILTER_MASK.shape)
            * _FILTER_MASK
            / np.sqrt(_FILTER_MASK.sum(axis=0)),
            np.zeros(n_filters),
            rng.normal(0, 1 / n_filters, (n_filters, n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(param.astype(np.float32) for param in params))

    @classmethod
    def train(
        cls,
        windows: np.ndarray,
        targets: np.ndarray,
        n_classes: int,
        n_steps: int,
        batch_size: int = 48,
        learning_rate: float = 0.02,
    ) -> "ByteNetwork":
        """Minimise cross-entropy with Adam, using a fixed seed and a learning rate that decays linearly to 0."""
        rng = np.random.default_rng(0)
        network = cls.untrained(n_classes, rng)
        params = list(vars(network).values())
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            batch_idx = rng.integers(len(windows), size=batch_size)
            step_size = (
                learning_rate
                * (1 - (step - 1) / n_steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            gradients = network.gradients(windows[batch_idx], targets[batch_idx])
            for param, first_moment, second_moment, gradient in zip(
                params, first_moments, second_moments, gradients, strict=True
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            self._responses(self._patches(windows[batch])).max(
                axis=0, out=pooled[batch]
            )
        return self._classify(np.maximum(pooled + self.filter_bias, 0))

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the mean cross-entropy gradient for each parameter. It flows only through each filter's argmax."""
        row_idx = np.arange(len(windows))[:, None]
        patches = self._patches(windows)
        feature_maps = self._responses(patches)
        max_positions = feature_maps.argmax(axis=0)
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)

        logit_grad = self._classify(hidden)
        logit_grad[row_idx[:, 0], targets] -= 1
        logit_grad /= len(windows)
        hidden_grad = (logit_grad @ self.output.T) * (hidden > 0)

        patch_bytes = windows[
            row_idx[:, :, None],
            max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH),
        ].astype(int)
        embedding_idx = patch_bytes[..., None] * EMBEDDING_SIZE + np.arange(
            EMBEDDING_SIZE
        )
        patch_grad = hidden_grad[:, :, None] * self.filters.T
        return [
            np.bincount(
                embedding_idx.ravel(), patch_grad.ravel(), self.embedding.size
            ).reshape(self.embedding.shape),
            np.einsum("wft,wf->tf", patches[max_positions, row_idx], hidden_grad)
            * _FILTER_MASK,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract sliding patches of byte embeddings at the maximum filter width, indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        views = sliding_window_view(embedded, len(_FILTER_MASK), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        return np.ascontiguousarray(views.transpose(1, 0, 2))

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        return (patches.reshape(-1, len(_FILTER_MASK)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _classify(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
