"""A small causal self-attention network (Vaswani et al., 2017) in NumPy, with backpropagation and Adam.

The network has one block: token and position embeddings, masked attention, and a feed-forward layer, the last
two with residual connections. It predicts the *class* of the next token. The output layer has a fixed bias
per input, so the low-dimensional hidden states only need to model what earlier tokens add to the last one.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickmood.llm.arrays import sizes_to_offsets, sizes_to_run_ids, concat_ranges

# ALiBi slope: the attention score penalty per token of distance (Press, Smith and Lewis, ICLR 2022).
RECENCY_BIAS = 0.4

# Lower bound for logits, chosen so that exp() stays well clear of float32 underflow.
_MIN_LOGIT = -60.0
# Adam's decay rates for the first and second moments, beta1 and beta2 (Kingma and Ba, 2015).
_MOMENTUM, _SQUARES = 0.9, 0.99


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. The defaults are small enough to train on and score every token of a large corpus on CPUs.

    Each token has at least ``overlap`` and at most ``window`` preceding tokens as context.
    """

    width: int = 8
    hidden: int = 8
    window: int = 16
    overlap: int = 4
    classes: int = 64
    inputs: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.window:
            raise ValueError("windows must overlap by less than their length")

    @cached_property
    def layers(self) -> dict[str, tuple[int, int]]:
        square_shape = self.width, self.width
        return {
            "token": (self.inputs, self.width),
            "position": (self.window, self.width),
            "match": square_shape,
            "value": square_shape,
            "widen": (self.width, self.hidden),
            "narrow": (self.hidden, self.width),
            "output": (self.width, self.classes),
        }

    def split(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat weight vector into per-layer views."""
        ends = np.cumsum([rows * columns for rows, columns in self.layers.values()])
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self.layers.items(), np.split(weights, ends))
        }

    def initial_weights(self) -> np.ndarray:
        """Return random weights with a zeroed output layer, so that an untrained network predicts its prior."""
        num_weights = sum(rows * columns for rows, columns in self.layers.values())
        weights = (
            np.random.default_rng(0)
            .normal(0, self.width**-0.5, num_weights)
            .astype(np.float32)
        )
        self.split(weights)["output"][:] = 0
        return weights


class ContextWindows(NamedTuple):
    """Sliding windows over concatenated texts. Each token is scored in exactly one window; none spans two texts."""

    text: np.ndarray
    start: np.ndarray
    first: np.ndarray  # first scored column; earlier columns are context only
    stop: np.ndarray

    @classmethod
    def over(
        cls, token_counts: np.ndarray, window: int, overlap: int
    ) -> ContextWindows:
        stride = window - overlap
        window_counts = np.maximum(1, -((overlap - token_counts) // stride))
        text_ids = sizes_to_run_ids(window_counts)
        offset = concat_ranges(0, window_counts) * stride
        return cls(
            text_ids,
            sizes_to_offsets(token_counts)[text_ids] + offset,
            np.where(offset, overlap, 0),
            token_counts[text_ids] - offset,
        )

    def rows(self, values: np.ndarray, window: int) -> np.ndarray:
        """Gather per-token values into one row per window."""
        return sliding_window_view(np.pad(values, (0, window)), window)[self.start]

    def scored(self, window: int) -> np.ndarray:
        prefix_masks = np.tri(window + 1, window, -1, dtype=bool)
        return prefix_masks.take(self.first, axis=0) ^ prefix_masks.take(
            self.stop, axis=0, mode="clip"
        )


class _ForwardPass(NamedTuple):
    embedded: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    gathered: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    states: np.ndarray


class AttentionNetwork:
    """Attention model whose output odds are multiplied by each input's prior probabilities for the next class."""

    def __init__(
        self, config: NetworkConfig, weights: np.ndarray, prior: np.ndarray
    ) -> None:
        self.shape = config
        self.weights = weights.astype(np.float32)
        self._prior = prior.astype(np.float32)
        self._sum_classes, self._gradient = np.ones(
            config.classes, np.float32
        ), np.zeros_like(self.weights)
        self._layers, self._slopes = config.split(self.weights), config.split(
            self._gradient
        )
        self._token_cells = np.arange(config.inputs * config.width).reshape(
            -1, config.width
        )
        distances = np.subtract.outer(*[np.arange(config.window, dtype=np.float32)] * 2)
        self._causal = np.tril(np.exp(-RECENCY_BIAS * np.abs(distances)))
        self._sum_rows = np.ones((config.window, config.window), np.float32)

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        return rows.reshape(-1, self.shape.window, rows.shape[-1])

    def _row_sums(self, matrices: np.ndarray) -> np.ndarray:
        """Broadcast each row's sum across that row. A single matrix product is several times faster than ``sum``."""
        return (matrices.reshape(-1, self.shape.window) @ self._sum_rows).reshape(
            matrices.shape
        )

    def _forward(self, inputs: np.ndarray) -> _ForwardPass:
        layers, width = self._layers, self.shape.width
        windows = layers["token"].take(inputs, axis=0)
        windows += layers["position"]
        embedded = windows.reshape(-1, width)
        # With a single head, the query and key projections can be fused into one matrix, ``match``.
        queries = self._windows(embedded @ layers["match"])
        attention = _unnormalised_softmax(queries @ windows.swapaxes(1, 2))
        attention *= self._causal
        attention /= self._row_sums(attention)
        context = (attention @ windows).reshape(-1, width)
        attended = context @ layers["value"]
        attended += embedded
        hidden = attended @ layers["widen"]
        np.maximum(hidden, np.zeros_like(hidden), out=hidden)
        states = hidden @ layers["narrow"]
        states += attended
        return _ForwardPass(
            embedded, queries, attention, context, attended, hidden, states
        )

    def log_probabilities(
        self, inputs: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Sum the log probabilities of the target classes selected by ``mask``, for each window in a batch."""
        positions = np.flatnonzero(mask)
        odds = _unnormalised_softmax(
            self._forward(inputs).states.take(positions, axis=0)
            @ self._layers["output"]
        )
        priors = self._prior.take(inputs.take(positions), axis=0)
        log_probs = np.zeros(mask.size)
        target_idx = np.arange(0, odds.size, self.shape.classes) + targets.take(
            positions
        )
        log_probs[positions] = (
            np.log(odds.take(target_idx))
            + np.log(priors.take(target_idx))
            - np.log(np.einsum("ij,ij->i", odds, priors))
        )
        return log_probs.reshape(mask.shape) @ np.ones(self.shape.window)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood of the targets selected by ``mask``.

        The returned buffer is overwritten by the next call.
        """
        layers = self._layers
        width = self.shape.width
        activations = self._forward(inputs)
        grads = self._slopes
        loss_weights = mask.ravel() / np.float32(np.count_nonzero(mask))

        d_logits = _unnormalised_softmax(activations.states @ layers["output"])
        d_logits *= self._prior.take(inputs.ravel(), axis=0)
        totals = d_logits @ self._sum_classes
        d_logits.ravel()[
            np.arange(0, d_logits.size, self.shape.classes) + targets.ravel()
        ] -= totals
        # ``d_logits`` still needs a per-row scale factor, which is applied to the smaller matrices instead.
        row_scale = np.repeat(loss_weights / totals, width).reshape(-1, width)
        grads["output"][:] = (activations.states * row_scale).T @ d_logits
        d_states = d_logits @ layers["output"].T.copy()
        d_states *= row_scale

        grads["narrow"][:] = activations.hidden.T @ d_states
        d_hidden = d_states @ layers["narrow"].T.copy()
        d_hidden *= activations.hidden > 0
        grads["widen"][:] = activations.attended.T @ d_hidden
        d_states += d_hidden @ layers["widen"].T.copy()

        grads["value"][:] = activations.gathered.T @ d_states
        windows = self._windows(activations.embedded)
        d_context = self._windows(d_states @ layers["value"].T.copy())
        d_scores = d_context @ windows.swapaxes(1, 2)
        d_scores -= self._row_sums(d_scores * activations.attention)
        d_scores *= activations.attention
        d_queries = (d_scores @ windows).reshape(-1, width)
        grads["match"][:] = activations.embedded.T @ d_queries
        d_states += d_queries @ layers["match"].T.copy()
        d_windows = self._windows(d_states)
        d_windows += activations.attention.swapaxes(1, 2) @ d_context
        d_windows += d_scores.swapaxes(1, 2) @ activations.queries

        grads["position"][:] = d_windows.sum(axis=0)
        grads["token"][:] = 0
        np.add.at(
            grads["token"].ravel(),
            self._token_cells.take(inputs, axis=0).ravel(),
            d_states.ravel(),
        )
        return self._gradient

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        learning_rate: float,
    ) -> None:
        """Run one Adam step per batch."""
        first_moment = np.zeros_like(self.weights)
        second_moment = np.zeros_like(self.weights)
        for step, batch in enumerate(batches, 1):
            # The epsilon keeps the moments of unused weights from decaying into slow subnormal floats.
            gradient = self.gradient(*batch) + np.float32(1e-12)
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SQUARES) * (gradient * gradient - second_moment)
            bias_correction = (1 - _SQUARES**step) ** 0.5 / (1 - _MOMENTUM**step)
            self.weights -= (
                learning_rate
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )


def _unnormalised_softmax(logits: np.ndarray) -> np.ndarray:
    """Exponentiate logits, up to a per-row factor. The row maximum is subtracted only on overflow or underflow."""
    try:
        with np.errstate(over="raise", under="raise"):
            return np.exp(logits)
    except FloatingPointError:
        return np.exp(
            np.maximum(logits - logits.max(axis=-1, keepdims=True), _MIN_LOGIT)
        )
