"""Binary conditional random fields (CRFs) on linear chains and trees.

A labelling's score is the sum of the weighted features of every node with label 1, plus the
potential `[edge type, parent label, node label]` of every node with a parent (or predecessor).
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Clip log odds to avoid overflow in products; larger values are effectively certain anyway.
_MAX_LOG_ODDS = 100.0


class Weights(NamedTuple):
    """CRF parameters: one weight per feature and a 2x2 table of log potentials per edge type."""

    features: np.ndarray
    potentials: np.ndarray


class Beliefs(NamedTuple):
    """The log partition function, node marginals for label 1, and joint marginals of each edge."""

    log_partition: float
    nodes: np.ndarray
    edges: np.ndarray


class Chains:
    """A sequence of nodes split into linear chains at `offsets`. All edges have type 0."""

    def __init__(self, offsets: np.ndarray):
        self.kinds = np.zeros(offsets[-1], np.int64)
        self.kinds[offsets[offsets < offsets[-1]]] = -1

    def beliefs(self, scores: np.ndarray, potentials: np.ndarray) -> Beliefs:
        """Compute exact marginals with the forward-backward algorithm, storing messages as odds."""
        factors = np.exp(
            _potentials_by_node(potentials, self.kinds).clip(
                -_MAX_LOG_ODDS, _MAX_LOG_ODDS
            )
        )
        factors[:, :, 1] *= np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))[:, None]
        forward = _incoming_messages(factors)
        backward = _incoming_messages(factors[::-1].swapaxes(1, 2))[::-1]
        joint = forward[:, :, None] * factors
        edges = joint * backward[:, None, :]
        edges /= edges.sum(axis=(1, 2), keepdims=True)
        return Beliefs(
            np.log(joint.sum(axis=(1, 2))).sum(), edges[:, :, 1].sum(axis=1), edges
        )


class Forest:
    """Trees defined by each node's parent, depth and edge type. Roots have parent and type -1."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray, edge_types: np.ndarray):
        self.parents, self.kinds = parents, edge_types
        self._levels = np.split(np.argsort(depths), np.cumsum(np.bincount(depths))[:-1])

    def beliefs(self, scores: np.ndarray, potentials: np.ndarray) -> Beliefs:
        """Compute exact marginals with an upward and a downward sum-product pass."""
        tables = _potentials_by_node(potentials, self.kinds)
        # The extra last element is a virtual parent of all roots, with its label fixed at 0.
        subtree_odds = np.append(scores, 0.0)
        messages = np.zeros((len(scores), 2))
        for level in reversed(self._levels):
            tables[level, :, 1] += subtree_odds[level, None]
            messages[level] = np.logaddexp(tables[level, :, 0], tables[level, :, 1])
            np.add.at(
                subtree_odds,
                self.parents[level],
                messages[level, 1] - messages[level, 0],
            )

        edges = np.exp(tables - messages[:, :, None])
        nodes = np.zeros(len(scores) + 1)
        for level in self._levels:
            parent_probs = nodes[self.parents[level]]
            edges[level] *= np.column_stack([1 - parent_probs, parent_probs])[
                :, :, None
            ]
            nodes[level] = edges[level, :, 1].sum(axis=1)
        return Beliefs(messages[:, 0].sum(), nodes[:-1], edges)


def marginals(
    graph: Chains | Forest, features: np.ndarray, weights: Weights
) -> np.ndarray:
    """Return each node's marginal probability of label 1."""
    return graph.beliefs(features @ weights.features, weights.potentials).nodes.clip(
        0, 1
    )


def fit(
    graph: Chains | Forest,
    features: np.ndarray,
    evidence: np.ndarray,
    prior: Weights,
    prior_strength: float,
    max_iter: int = 50,
) -> Weights:
    """Fit maximum a posteriori weights to `evidence` under a Gaussian prior centred on `prior`.

    `evidence` holds each node's annotation as log odds for label 1: large in magnitude for
    confident labels, and 0 for unlabelled nodes.
    """
    prior_mean = np.concatenate([prior.features, prior.potentials.ravel()])
    edge_type_one_hot = (
        graph.kinds == np.arange(len(prior.potentials))[:, None]
    ).astype(float)

    def unpack_weights(params: np.ndarray) -> Weights:
        feature_weights, edge_weights = np.split(params, [len(prior.features)])
        return Weights(feature_weights, edge_weights.reshape(prior.potentials.shape))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = unpack_weights(params)
        delta = params - prior_mean
        scores = features @ weights.features
        free = graph.beliefs(scores, weights.potentials)
        clamped = graph.beliefs(scores + evidence, weights.potentials)
        feature_grad = (free.nodes - clamped.nodes) @ features
        edge_grad = edge_type_one_hot @ (free.edges - clamped.edges).reshape(-1, 4)
        loss = (
            free.log_partition
            - clamped.log_partition
            + prior_strength * delta @ delta / 2
        )
        return (
            loss,
            np.concatenate([feature_grad, edge_grad.ravel()]) + prior_strength * delta,
        )

    return unpack_weights(_minimize(loss_and_gradient, prior_mean, max_iter))


def _potentials_by_node(potentials: np.ndarray, edge_types: np.ndarray) -> np.ndarray:
    """Look up each node's log potential table. Edge type -1 maps to all zeros."""
    return np.concatenate([potentials, np.zeros((1, 2, 2))])[edge_types]


def _incoming_messages(factors: np.ndarray) -> np.ndarray:
    """Return the normalized row vector passed to each 2x2 factor by the factors before it."""
    odds = [last := 1.0]
    for a, b, c, d in zip(*factors.reshape(-1, 4).T.tolist()):
        odds.append(last := (b + d * last) / (a + c * last))
    odds = np.array(odds[:-1])
    return np.column_stack([1 / (1 + odds), odds / (1 + odds)])


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize `objective` using L-BFGS with a backtracking line search."""
    history = deque(maxlen=20)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-3:
            break
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
            if np.abs(step).max() < 1e-6:
                return params
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - grad_diff @ result / (step @ grad_diff)) * step
    return result
