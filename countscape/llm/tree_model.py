"""A tree-structured conditional random field (CRF) with binary (on/off) node labels.

A node that is on contributes the weighted sum of its features, and a node that shares its parent's
label contributes the coupling for its edge type. One upward and one downward pass of sum-product
belief propagation give every node's exact marginal. Trees are processed in batches, level by level.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_STEPS = 5000


class Forest:
    """Trees stored as parent and depth arrays. A root has depth 0 and is its own parent."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        self.is_child = depths > 0
        by_depth = np.split(
            np.argsort(depths, kind="stable"), np.bincount(depths).cumsum()[:-1]
        )
        self.levels = by_depth[1:]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def within(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are flagged or have a flagged ancestor."""
        inherited = flags.copy()
        for level in self.levels:
            inherited[level] |= inherited[self.parents[level]]
        return inherited


@dataclass(frozen=True)
class Evidence:
    """A forest with each node's row of `features` and the type of the edge to its parent."""

    forest: Forest
    features: np.ndarray
    edge_kinds: np.ndarray


@dataclass(frozen=True)
class Beliefs:
    """Each node's marginal probability of being `on`, and of `agreeing` with its parent."""

    on: np.ndarray
    agreeing: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class TreeModel:
    weights: np.ndarray
    couplings: np.ndarray

    @classmethod
    def fit(
        cls,
        evidence: Evidence,
        labels: np.ndarray,
        n_edge_kinds: int,
        l2_penalty: float = 1.0,
    ) -> TreeModel:
        """Fit the model to boolean node `labels` by L2-regularized maximum likelihood."""
        forest = evidence.forest
        n_features = evidence.features.shape[1]

        def sufficient_stats(on: np.ndarray, agreeing: np.ndarray) -> np.ndarray:
            edge_stats = np.bincount(
                evidence.edge_kinds, agreeing * forest.is_child, n_edge_kinds
            )
            return np.concatenate([on @ evidence.features, edge_stats])

        observed = sufficient_stats(
            labels.astype(float), labels == labels[forest.parents]
        )

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            beliefs = cls(*np.split(params, [n_features])).infer(evidence)
            loss = beliefs.log_partition - params @ (observed - l2_penalty / 2 * params)
            return (
                loss,
                sufficient_stats(beliefs.on, beliefs.agreeing)
                - observed
                + l2_penalty * params,
            )

        return cls(
            *np.split(
                _minimize_bfgs(loss_and_gradient, np.zeros(len(observed))), [n_features]
            )
        )

    def infer(self, evidence: Evidence) -> Beliefs:
        """Compute exact marginals by sum-product. Beliefs and messages are log odds of being on."""
        forest = evidence.forest
        parents = evidence.forest.parents
        couplings = self.couplings[evidence.edge_kinds]
        upward_logits = evidence.features @ self.weights
        messages = np.zeros(len(parents))
        log_partition = 0.0
        for level in reversed(forest.levels):
            messages[level] = _compute_message(upward_logits[level], couplings[level])
            log_partition += np.logaddexp(upward_logits[level], couplings[level]).sum()
            np.add.at(upward_logits, parents[level], messages[level])
        log_partition += np.logaddexp(0, upward_logits[~forest.is_child]).sum()

        logits = upward_logits.copy()
        agreeing = np.ones(len(parents))
        for level in forest.levels:
            inside = upward_logits[level]
            outside = logits[parents[level]] - messages[level]
            logits[level] = inside + _compute_message(outside, couplings[level])
            agreement_score = couplings[level] + np.logaddexp(0, inside + outside)
            agreeing[level] = _sigmoid(agreement_score - np.logaddexp(inside, outside))
        return Beliefs(_sigmoid(logits), agreeing, log_partition)


def _compute_message(belief: np.ndarray, coupling: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, belief + coupling) - np.logaddexp(belief, coupling)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimize_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex function using BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    identity = np.eye(len(params))
    inv_hessian = identity / np.sqrt(1 + np.abs(gradient).max())
    history = deque([loss], maxlen=10)
    for _ in range(MAX_STEPS):
        stalled = len(history) == history.maxlen and history[0] - loss <= 1e-4 * (
            1 + loss
        )
        if stalled or np.abs(gradient).max() < 1e-4:
            return params
        step = -inv_hessian @ gradient
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        if (curvature := step @ gradient_delta) > 0:
            transform = identity - np.outer(step, gradient_delta) / curvature
            inv_hessian = (
                transform @ inv_hessian @ transform.T + np.outer(step, step) / curvature
            )
        params, (loss, gradient) = params + step, trial
        history.append(loss)
    raise RuntimeError(f"the tree model did not converge in {MAX_STEPS} steps")
