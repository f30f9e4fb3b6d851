"""A single-block causal self-attention network in NumPy, with backpropagation and an Adam optimiser.

Each window contains two strides of inputs. Only the second stride is predicted, and each of its positions attends
to itself and all earlier positions. Windows slide by one stride, so every token is predicted exactly once
with more than one stride of context.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# While the softmax denominator is within this factor of 1, single precision is safe without shifting the logits.
_MAX_SAFE_EXP_SUM = 1e15
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class Network:
    """The network architecture. `width` must be even. Weights are a flat vector that can be averaged across tasks."""

    inputs: int = 1024
    width: int = 8
    hidden: int = 16
    classes: int = 64
    stride: int = 8

    @cached_property
    def _shapes(self) -> dict[str, tuple[int, ...]]:
        """Parameter shapes. `match` is the single head's query-key matrix product; `output` ends in a bias column."""
        return {
            "embedding": (self.inputs, self.width),
            "match": (self.width, self.width),
            "value": (self.width, self.width),
            "expand": (self.width, self.hidden),
            "contract": (self.hidden, self.width),
            "output": (self.classes, self.width + 1),
            "distance_bias": (2 * self.stride,),
        }

    @cached_property
    def _distances(self) -> np.ndarray:
        """Relative distance from each key position to each query position. Negative for future keys."""
        return (
            self.stride + np.arange(self.stride) - np.arange(2 * self.stride)[:, None]
        )

    @cached_property
    def _pair_places(self) -> np.ndarray:
        """Indices of each input's embedding in the flat view returned by `_as_complex_view`."""
        return np.arange(self.inputs * self.width // 2).reshape(self.inputs, -1)

    def parts(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Return named views into a flat vector of weights or gradients."""
        views, offset = {}, 0
        for name, shape in self._shapes.items():
            views[name] = weights[offset : offset + math.prod(shape)].reshape(shape)
            offset += views[name].size
        return views

    def initial_weights(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Initialise weights to predict `class_priors` in any context and attend mostly to recent positions."""
        size = sum(map(math.prod, self._shapes.values()))
        weights = (
            np.random.default_rng(seed)
            .normal(0, 0.5 / math.sqrt(self.width), size)
            .astype(np.float32)
        )
        params = self.parts(weights)
        params["output"][:] = 0
        params["output"][:, -1] = np.log(class_priors)
        params["distance_bias"][:] = -np.log1p(np.arange(2 * self.stride))
        return weights

    def log_probabilities(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each class in `targets`, which has one stride per window."""
        params = self.parts(weights)
        hidden_states = self._forward(params, windows)[-1]
        _, exp_sums, shifts = _softmax_terms(lambda: params["output"] @ hidden_states)
        logits = (params["output"].T.take(targets.ravel(), axis=1) * hidden_states).sum(
            axis=0
        )
        return (logits - shifts - np.log(exp_sums)).reshape(targets.shape)

    def gradient(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood. Negative targets are padding and add no loss."""
        params = self.parts(weights)
        gradient = np.zeros_like(weights)
        grads = self.parts(gradient)
        (
            context,
            query_inputs,
            queries,
            attention,
            weighted_context,
            attn_output,
            activations,
            hidden_states,
        ) = self._forward(params, windows)
        d_logits, exp_sums, _ = _softmax_terms(lambda: params["output"] @ hidden_states)
        d_logits.reshape(-1)[
            targets.ravel() * np.intp(targets.size) + np.arange(targets.size)
        ] -= exp_sums
        # Leave `d_logits` unnormalised: scaling the smaller matrices instead gives the same products.
        scales = (targets.ravel() >= 0) / exp_sums
        grads["output"][:] = d_logits @ (hidden_states * scales).T

        d_hidden_states = (params["output"][:, :-1].T @ d_logits) * scales
        d_activations = params["contract"] @ d_hidden_states
        d_activations *= activations > 0
        d_attn_output = np.ascontiguousarray(
            (d_hidden_states + params["expand"] @ d_activations).T
        )
        grads["contract"][:] = activations @ d_hidden_states.T
        grads["expand"][:] = (d_activations @ attn_output).T
        grads["value"][:] = weighted_context.T @ d_attn_output

        d_weighted_context = (d_attn_output @ params["value"].T).reshape(queries.shape)
        d_scores = _window_dot_products(context, d_weighted_context)
        d_scores *= attention
        d_scores -= attention * d_scores.sum(axis=0)
        d_queries = (d_scores.transpose(1, 2, 0) @ context).reshape(query_inputs.shape)
        causal_mask = self._distances >= 0
        d_causal_bias = np.ones(len(windows), weights.dtype) @ d_scores
        grads["distance_bias"][:] = np.bincount(
            self._distances[causal_mask], d_causal_bias[causal_mask]
        )
        grads["match"][:] = query_inputs.T @ d_queries / math.sqrt(self.width)

        d_context = (
            attention.transpose(1, 0, 2) @ d_weighted_context
            + d_scores.transpose(1, 0, 2) @ queries
        )
        d_query_inputs = d_attn_output + d_queries @ (
            params["match"].T / math.sqrt(self.width)
        )
        d_context[:, self.stride :] += d_query_inputs.reshape(queries.shape)
        np.add.at(
            _as_complex_view(grads["embedding"]),
            self._pair_places.take(windows, axis=0).ravel(),
            _as_complex_view(d_context),
        )
        return gradient / targets.size

    def _forward(
        self, params: dict[str, np.ndarray], windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return every layer's output. The last two have a column per position; the last ends in a bias row of ones."""
        context = params["embedding"].take(windows, axis=0)
        query_inputs = context[:, self.stride :].reshape(-1, self.width)
        queries = (query_inputs @ (params["match"] / math.sqrt(self.width))).reshape(
            -1, self.stride, self.width
        )
        causal_bias = np.where(
            self._distances >= 0, params["distance_bias"][self._distances], -np.inf
        )
        biases = causal_bias[:, None].repeat(len(windows), axis=1)
        attention, exp_sums, _ = _softmax_terms(
            lambda: _window_dot_products(context, queries) + biases
        )
        attention *= 1 / exp_sums
        weighted_context = (attention.transpose(1, 2, 0) @ context).reshape(
            query_inputs.shape
        )
        attn_output = query_inputs + weighted_context @ params["value"]
        activations = params["expand"].T @ attn_output.T
        activations *= activations > 0
        hidden_states = np.ones((self.width + 1, len(attn_output)), attn_output.dtype)
        np.add(
            params["contract"].T @ activations, attn_output.T, out=hidden_states[:-1]
        )
        return (
            context,
            query_inputs,
            queries,
            attention,
            weighted_context,
            attn_output,
            activations,
            hidden_states,
        )


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates its own copy of `weights`."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights.copy()
        self._mean, self._square = np.zeros((2, len(weights)), weights.dtype)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        # Without the offset, the moments of unused rows decay into subnormal numbers, which are very slow.
        gradient = gradient + 1e-15
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
        self._square += (1 - _SQUARE_MOMENTUM) * (gradient * gradient - self._square)
        bias_correction = math.sqrt(1 - _SQUARE_MOMENTUM**self._steps) / (
            1 - _MOMENTUM**self._steps
        )
        self.weights -= (
            learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 1e-6)
        )


def _as_complex_view(values: np.ndarray) -> np.ndarray:
    """Return a flat view of adjacent value pairs as complex numbers, which halves the scatter-add operations."""
    return values.reshape(-1).view(np.result_type(values, np.complex64))


def _window_dot_products(context: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute the dot products within each window, indexed by (context position, window, query)."""
    products = np.empty((context.shape[1], *queries.shape[:2]), context.dtype)
    np.matmul(
        context, np.ascontiguousarray(queries.mT), out=products.transpose(1, 0, 2)
    )
    return products


def _softmax_terms(
    compute_logits: Callable[[], np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray | float]:
    """Return exp(logits - shifts), its sums over the first axis, and the shifts.

    Subtracting the maximum doubles the cost, so logits are recomputed and shifted only when needed for stability.
    """
    terms, shifts = compute_logits(), 0.0
    with np.errstate(over="ignore"):
        exp_sums = np.exp(terms, out=terms).sum(axis=0)
    if not 1 / _MAX_SAFE_EXP_SUM < exp_sums.min() <= exp_sums.max() < _MAX_SAFE_EXP_SUM:
        terms = compute_logits()
        shifts = terms.max(axis=0)
        exp_sums = np.exp(terms - shifts, out=terms).sum(axis=0)
    return terms, exp_sums, shifts
