"""Learned partitioning of the vector space, trained on a bounded-size sample.

Based on Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor Search" (2020): the
sample's k-NN graph is partitioned into equal-sized cells, and a classifier extends those cells to the whole space.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

GRAPH_NEIGHBOURS = 15

_PROPAGATION_PASSES = 20
_TRAINING_STEPS = 100
_COMPARISON_BATCH_SIZE = 256


@dataclass(frozen=True)
class Router:
    """Softmax classifier that maps an L2-normalised vector to a cell."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_cells: int, seed: int) -> Self:
        """Train the classifier to predict the cell distribution of each sampled vector and its neighbours."""
        if num_cells == 1:
            return cls(np.zeros((sample.shape[1], 1)), np.zeros(1))
        graph = build_knn_graph(sample, min(GRAPH_NEIGHBOURS, len(sample) - 1))
        labels = balanced_partition(
            graph, _l2_normalize(sample), num_cells, np.random.default_rng(seed)
        )
        votes = labels[np.column_stack([np.arange(len(sample)), graph])]
        targets = (
            _count_labels_per_node(
                np.indices(votes.shape)[0], votes, len(sample), num_cells
            )
            / votes.shape[1]
        )
        return cls(*_fit_softmax_regression(_l2_normalize(sample), targets))

    @property
    def dimensions(self) -> int:
        """The input dimensionality of the classifier."""
        return len(self.weights)

    @property
    def cells(self) -> int:
        """The number of cells."""
        return len(self.bias)

    def ranked_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return all cell ids for each vector, sorted by descending probability."""
        return np.argsort(
            -(_l2_normalize(vectors) @ self.weights + self.bias), axis=1, kind="stable"
        )


def build_knn_graph(sample: np.ndarray, num_neighbours: int) -> np.ndarray:
    """Return the indices of each vector's nearest neighbours by inner product, excluding the vector itself."""
    vectors = (sample / np.abs(sample).max()).astype(np.float32)
    graph = []
    for start in range(0, len(vectors), _COMPARISON_BATCH_SIZE):
        scores = vectors[start : start + _COMPARISON_BATCH_SIZE] @ vectors.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        graph.append(
            np.argpartition(scores, -num_neighbours, axis=1)[:, -num_neighbours:].copy()
        )
    return np.concatenate(graph)


def balanced_partition(
    graph: np.ndarray, vectors: np.ndarray, num_cells: int, rng: np.random.Generator
) -> np.ndarray:
    """Partition a graph into cells of nearly equal size with a small edge cut, using balanced label propagation.

    Cells are seeded from random vectors. In each pass every node picks the cell that holds most of its neighbours, and
    a cell over capacity keeps the nodes with the highest affinity. Votes from earlier passes decay rather than reset,
    which prevents neighbouring nodes from oscillating between cells.
    """
    num_nodes = len(graph)
    src = np.indices(graph.shape)[0].ravel()
    dst = graph.ravel()
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    capacity = math.ceil(1.05 * num_nodes / num_cells)
    affinity = vectors @ vectors[rng.choice(num_nodes, num_cells, replace=False)].T
    for _ in range(_PROPAGATION_PASSES):
        affinity = affinity / 2 + _count_labels_per_node(
            src, _assign_cells(affinity, capacity)[dst], num_nodes, num_cells
        )
    return _assign_cells(affinity, capacity)


def _assign_cells(affinity: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each node to its highest-affinity cell that has capacity left."""
    labels = np.full(len(affinity), -1)
    free_slots = np.full(affinity.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        best_cells = np.where(free_slots > 0, affinity[unassigned], -np.inf).argmax(
            axis=1
        )
        sort_order = np.lexsort((-affinity[unassigned, best_cells], best_cells))
        unassigned = unassigned[sort_order]
        best_cells = best_cells[sort_order]
        within_capacity = (
            np.arange(len(best_cells)) - np.searchsorted(best_cells, best_cells)
            < free_slots[best_cells]
        )
        labels[unassigned[within_capacity]] = best_cells[within_capacity]
        free_slots -= np.bincount(
            best_cells[within_capacity], minlength=len(free_slots)
        )
    return labels


def _count_labels_per_node(
    nodes: np.ndarray, labels: np.ndarray, num_nodes: int, num_cells: int
) -> np.ndarray:
    return np.bincount(
        (nodes * num_cells + labels).ravel(), minlength=num_nodes * num_cells
    ).reshape(num_nodes, num_cells)


def _fit_softmax_regression(
    vectors: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy by gradient descent with momentum, preconditioned by the inputs' second moments."""
    inputs = np.column_stack([vectors, np.ones(len(vectors))]).astype(np.float32)
    projection = np.linalg.solve(
        inputs.T @ inputs + np.eye(inputs.shape[1]), inputs.T
    ).astype(np.float32)
    targets = targets.astype(np.float32)
    weights, velocity = np.zeros((2, inputs.shape[1], targets.shape[1]), np.float32)
    for _ in range(_TRAINING_STEPS):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        velocity = 0.9 * velocity + 2 * projection @ (
            targets - exp_logits / exp_logits.sum(axis=1, keepdims=True)
        )
        weights = weights + velocity
    return weights[:-1].astype(float), weights[-1].astype(float)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
