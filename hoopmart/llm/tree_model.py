"""A tree-structured conditional random field, with exact inference by sum-product message passing.

Each node is labelled content (1) or non-content (0). Each parent-child edge has a 2x2 table of log
potentials, the sum of one learned table per feature of the child. A root's parent is fixed to label 0.
"""

from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple

import numpy as np

TRAINING_STEPS = 150
LEARNING_RATE = 0.2
WEIGHT_DECAY = 1.0


class Tree(NamedTuple):
    """Per-node parent index (-1 for the root), depth and description (node type followed by attributes)."""

    parents: Sequence[int]
    depths: Sequence[int]
    descriptions: Sequence[tuple]


class Forest:
    """A batch of trees stored as flat arrays, to vectorize message passing over all nodes at the same depth."""

    def __init__(self, trees: Iterable[Tree]) -> None:
        parents, depths, description_ids, vocab = [], [], [], {}
        for tree in trees:
            parents += [
                parent + len(depths) if parent >= 0 else -1 for parent in tree.parents
            ]
            depths += tree.depths
            description_ids += [
                vocab.setdefault(description, len(vocab))
                for description in tree.descriptions
            ]
        self.parents = np.array(parents, np.int64)
        self.described_as = np.array(description_ids, np.int64)
        self.levels = np.split(
            np.argsort(depths, kind="stable"),
            np.cumsum(np.bincount(depths or [0]))[:-1],
        )
        self.features = [
            [(description[0], attribute) for attribute in description]
            for description in vocab
        ]

    def design(self, feature_index: dict[Hashable, int]) -> np.ndarray:
        """Build a binary design matrix with one row per distinct description and one column per known feature."""
        matrix = np.zeros((len(self.features), len(feature_index)))
        for row, features in enumerate(self.features):
            matrix[
                row,
                [
                    feature_index[feature]
                    for feature in features
                    if feature in feature_index
                ],
            ] = 1
        return matrix

    def pair_marginals(self, log_potentials: np.ndarray) -> np.ndarray:
        """Compute pairwise marginals from log potentials. Both are indexed by (node, parent label, node label)."""
        # The extra last element represents the virtual parent shared by all roots.
        child_messages, p_content = np.zeros((2, len(self.parents) + 1))
        p_given_parent = np.empty((len(self.parents), 2))
        for level in reversed(self.levels):
            content_scores = log_potentials[level, :, 1] + child_messages[level, None]
            upward = np.logaddexp(log_potentials[level, :, 0], content_scores)
            p_given_parent[level] = np.exp(content_scores - upward)
            np.add.at(child_messages, self.parents[level], upward[:, 1] - upward[:, 0])
        for level in self.levels:
            downward = p_content[self.parents[level]]
            p_content[level] = (1 - downward) * p_given_parent[
                level, 0
            ] + downward * p_given_parent[level, 1]
        p_parent = p_content[self.parents, None]
        return np.stack([1 - p_parent, p_parent], axis=1) * np.stack(
            [1 - p_given_parent, p_given_parent], axis=2
        )


class TreeModel(NamedTuple):
    """CRF parameters: a feature index and four log potentials per feature."""

    columns: dict[Hashable, int]
    weights: np.ndarray

    @classmethod
    def fit(cls, forest: Forest, labels: np.ndarray) -> "TreeModel":
        """Maximize the labels' log-likelihood with Adam. Its gradient is observed minus expected pair counts."""
        features = dict.fromkeys(
            feature for features in forest.features for feature in features
        )
        model = cls(
            {feature: column for column, feature in enumerate(features)},
            np.zeros((len(features), 4)),
        )
        design = forest.design(model.columns)
        flat_indices = forest.described_as[:, None] * 4 + np.arange(4)
        observed = np.eye(4)[2 * np.append(labels, 0)[forest.parents] + labels]

        first_moment, second_moment = np.zeros((2, *model.weights.shape))
        for step in range(1, TRAINING_STEPS + 1):
            residuals = observed - model._pair_marginals(forest, design).reshape(-1, 4)
            residual_sums = np.bincount(
                flat_indices.ravel(), residuals.ravel(), 4 * len(design)
            ).reshape(-1, 4)
            gradient = design.T @ residual_sums - WEIGHT_DECAY * model.weights
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.95 * second_moment + 0.05 * gradient**2
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
            )
            model.weights[:] += LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
        return model

    def content_marginals(self, forest: Forest) -> np.ndarray:
        """Return the probability that each node is content. Features not seen in training are ignored."""
        return self._pair_marginals(forest, forest.design(self.columns))[:, :, 1].sum(
            axis=1
        )

    def _pair_marginals(self, forest: Forest, design: np.ndarray) -> np.ndarray:
        return forest.pair_marginals(
            (design @ self.weights)[forest.described_as].reshape(-1, 2, 2)
        )
