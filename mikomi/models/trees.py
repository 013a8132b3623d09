"""Bagged regression trees for a single short series, run in NumPy inside the forest jobs' tasks.

A monthly series has a few dozen training rows, far too few for a distributed learner. All trees of
its forest are grown together instead, one level per vectorised step.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

# Standardised feature values closer than this are treated as equal and are never split apart.
MIN_GAP = 1e-7
# Splits whose gains agree within this relative tolerance are treated as tied.
TIE_PRECISION = 1e-9
_LEFT, _RIGHT, _DONE = 0, 1, 2


class ForestParams(NamedTuple):
    """Forest hyperparameters. Sizes count distinct rows; ``max_depth=None`` means no limit."""

    max_depth: int | None = None
    min_leaf: int = 1
    min_split: int = 2
    n_trees: int = 100


class Forest(NamedTuple):
    """The nodes of all trees stored in flat arrays, starting with the ``n_trees`` roots.

    A row is routed to node ``child`` if its ``feature`` is at most ``threshold``, otherwise to
    ``child + 1``. A leaf points to itself. ``value`` is the node's mean target. ``size`` (distinct
    row count) and ``gain`` (the split's reduction in squared error) are not needed for prediction.
    """

    n_trees: int
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    size: np.ndarray | None = None
    gain: np.ndarray | None = None

    def descend(self, nodes: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Advance ``nodes``, of shape (rows, trees), by one level for each row of ``x``."""
        inputs = x.take(
            self.feature.take(nodes) + x.shape[1] * np.arange(len(x))[:, None]
        )
        return self.child.take(nodes) + (inputs > self.threshold.take(nodes))

    def paths(self, x: np.ndarray, root_offsets: np.ndarray | int = 0) -> np.ndarray:
        """Return the decision paths for ``x`` as node indices of shape (depth, rows, trees)."""
        levels = [np.tile(np.arange(self.n_trees), (len(x), 1)) + root_offsets]
        while ((next_level := self.descend(levels[-1], x)) != levels[-1]).any():
            levels.append(next_level)
        return np.array(levels)

    def predict(self, x: np.ndarray, root_offsets: np.ndarray | int = 0) -> np.ndarray:
        """Average the trees' predictions for each row of ``x``; see also :func:`stack_forests`."""
        leaves = self.value.take(self.paths(x, root_offsets)[-1])
        return leaves.mean(axis=1).clip(leaves.min(axis=1), leaves.max(axis=1))

    def importance(self, n_features: int) -> np.ndarray:
        """Return each feature's share of the total gain, or all zeros if there are no splits."""
        gains = np.bincount(self.feature, self.gain, n_features)
        return gains / (gains.sum() or 1.0)


def stack_forests(forests: Sequence[Forest]) -> tuple[Forest, np.ndarray]:
    """Concatenate forests that have the same number of trees.

    Returns the combined forest and the ``root_offsets`` that route row i to forest i.
    """
    offsets = np.cumsum([0, *(len(forest.child) for forest in forests[:-1])])
    reindexed = (
        (forest.feature, forest.threshold, forest.child + offset, forest.value)
        for forest, offset in zip(forests, offsets)
    )
    return (
        Forest(forests[0].n_trees, *map(np.concatenate, zip(*reindexed))),
        offsets[:, None],
    )


def bootstrap_counts(n_rows: int, n_trees: int, seed: int) -> np.ndarray:
    """Return how many times each tree samples each row, with shape (trees, rows)."""
    draws = np.random.default_rng(seed).integers(n_rows, size=(n_trees, n_rows))
    sample_ids = draws + n_rows * np.arange(n_trees)[:, None]
    return np.bincount(sample_ids.ravel(), None, draws.size).reshape(draws.shape)


def draw_feature_priorities(n_features: int, n_trees: int, seed: int) -> np.ndarray:
    """Draw random feature priorities per tree. Tied splits use the highest-priority feature."""
    return np.random.default_rng(seed + 1).random((n_trees, n_features)).argsort()


def grow_forest(
    x: np.ndarray, y: np.ndarray, params: ForestParams, seed: int
) -> Forest:
    """Grow trees on bootstrap samples, evaluating every feature and threshold at every node.

    A tree's randomness depends only on ``seed`` and its index, so a smaller forest is a prefix of
    a larger one.
    """
    samples = _BootstrapSamples(x, y, params, seed)
    n_nodes, capacity = len(samples.size), 2 * samples.size.sum()
    forest = Forest(
        n_trees=n_nodes,
        feature=np.zeros(capacity, np.int16),
        threshold=np.full(capacity, np.inf),
        child=np.arange(capacity, dtype=np.int32),
        value=np.zeros(capacity),
        size=np.zeros(capacity, np.int32),
        gain=np.zeros(capacity),
    )
    nodes = np.arange(n_nodes)
    size = samples.size
    sample_ids = samples.order[0]
    for depth in count():
        tree, weight, mean, scale = samples.measure(sample_ids, size)
        forest.value[nodes], forest.size[nodes] = mean, size
        is_active = (size >= max(params.min_split, 2 * params.min_leaf)) & (scale > 0)
        if depth == params.max_depth or not is_active.any():
            break
        samples.regroup(finished=sample_ids.compress((~is_active).repeat(size)))
        active = np.flatnonzero(is_active)
        splits = samples.split(tree[active], size[active], weight[active])
        splittable, feature, threshold, n_left, score = splits
        split = active[splittable]
        children = n_nodes + 2 * np.arange(len(splittable))
        parents = nodes[split]
        forest.feature[parents], forest.threshold[parents] = feature, threshold
        forest.child[parents], forest.gain[parents] = (
            children,
            score * (weight * scale**2)[split],
        )
        nodes = np.concatenate([children, children + 1])
        size = np.concatenate([n_left, size[split] - n_left])
        sample_ids = samples.by_side(samples.order[:1])[0]
        n_nodes += len(nodes)
    return Forest(forest.n_trees, *(column[:n_nodes] for column in forest[1:]))


class _BootstrapSamples:
    """The bootstrap samples of all trees. Row r of tree t has sample ID ``t * n_rows + r``.

    ``order`` has one row per non-constant feature. Each holds the active nodes' sample IDs, grouped
    by node and sorted by that feature within each node. Splitting preserves this order, so no
    re-sorting is needed.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, params: ForestParams, seed: int):
        self.n_rows = len(y)
        self.min_leaf = params.min_leaf
        n_trees = params.n_trees
        is_varying = np.ptp(x, axis=0) > MIN_GAP
        self.features = np.flatnonzero(is_varying | ~is_varying.any())
        columns = x.T[self.features]
        self.tied_lines = np.flatnonzero(
            (np.diff(np.sort(columns)) <= MIN_GAP).any(axis=1)
        )
        self.values = np.tile(columns, n_trees)
        self.target = np.tile(y, n_trees)

        tree_offsets = len(y) * np.arange(n_trees)[:, None]
        counts = bootstrap_counts(len(y), n_trees, seed).ravel()
        # Pack weight and weighted residual into a complex number so one cumsum computes both.
        self.weight = counts.astype(float)
        self.moment = counts.astype(complex)
        self.preference = draw_feature_priorities(x.shape[1], n_trees, seed).take(
            self.features, axis=1
        )

        sample_ids = (
            np.argsort(columns, kind="stable")[:, None, :] + tree_offsets
        ).ravel()
        self.order = sample_ids.compress((counts > 0).take(sample_ids)).reshape(
            len(columns), -1
        )
        self.size = np.count_nonzero(counts.reshape(n_trees, -1), axis=1)
        self.side = np.full(len(counts), _LEFT, np.int8)

    def measure(self, sample_ids: np.ndarray, size: np.ndarray):
        """Return each node's tree index, weight, mean and sum of absolute residuals.

        Also stores the residuals in ``moment``, normalised by that sum.
        """
        start = size.cumsum() - size
        weights = self.weight.take(sample_ids)
        targets = self.target.take(sample_ids)
        first_target = targets[start]
        targets -= first_target.repeat(size)
        node_weight = np.add.reduceat(weights, start)
        mean = np.add.reduceat(weights * targets, start) / node_weight
        residuals = weights * (targets - mean.repeat(size))
        scale = np.add.reduceat(np.abs(residuals), start)
        self.moment.imag[sample_ids] = residuals / np.where(scale > 0, scale, 1).repeat(
            size
        )
        return sample_ids[start] // self.n_rows, node_weight, first_target + mean, scale

    def split(self, tree: np.ndarray, size: np.ndarray, weight: np.ndarray):
        """Find each active node's best split and record which side each sample falls on.

        Returns the splittable nodes with their feature, threshold, left child size and score.
        """
        n_features, n_samples = self.order.shape
        node = np.arange(len(size)).repeat(size)
        start = size.cumsum() - size
        n_left = np.arange(1, n_samples + 1) - start.take(node)
        is_valid = np.minimum(n_left, size.take(node) - n_left) >= self.min_leaf
        scores = self._scores(node, weight, is_valid)

        best_score = np.maximum.reduceat(scores.max(axis=0), start)
        cutoff = np.where(
            best_score > TIE_PRECISION**2, best_score * (1 - TIE_PRECISION), np.inf
        )
        candidates = np.flatnonzero(scores >= cutoff.take(node))
        feat_idx = candidates // n_samples
        candidate_node = node.take(candidates - feat_idx * n_samples)
        best_key = np.full(len(size), -1)
        priority = self.preference.take(
            tree.take(candidate_node) * n_features + feat_idx
        )
        np.maximum.at(best_key, candidate_node, priority * scores.size + candidates)
        splittable = np.flatnonzero(best_key >= 0)
        feat_idx, pos = np.divmod(best_key % scores.size, n_samples)

        sample_ids = self.order.take(
            (feat_idx * n_samples).take(node) + np.arange(n_samples)
        )
        goes_right = np.arange(n_samples) > pos.take(node)
        self.side[sample_ids] = np.where(
            best_key.take(node) >= 0, goes_right, np.int8(_DONE)
        )
        feat_idx, pos = feat_idx[splittable], pos[splittable]
        lower, upper = (self.values[feat_idx, sample_ids[i]] for i in (pos, pos + 1))
        # The margin routes a value at the exact midpoint to the left, regardless of rounding.
        threshold = (lower + upper) / 2 + MIN_GAP / 4
        return (
            splittable,
            self.features[feat_idx],
            threshold,
            n_left[pos],
            best_score[splittable],
        )

    def regroup(self, finished: np.ndarray) -> None:
        """Drop the ``finished`` samples and make the latest splits' children the active nodes."""
        self.side[finished] = _DONE
        if self.side.any():
            self.order = self.by_side(self.order)

    def by_side(self, order: np.ndarray) -> np.ndarray:
        """Partition ``order`` into left-child samples followed by right-child samples."""
        sides = self.side.take(order).ravel()
        groups = [
            order.compress(sides == side).reshape(len(order), -1)
            for side in (_LEFT, _RIGHT)
        ]
        return np.concatenate(groups, axis=1)

    def _scores(
        self, node: np.ndarray, weight: np.ndarray, is_valid: np.ndarray
    ) -> np.ndarray:
        """Score a split after each sample as (left residual sum)^2 / (left weight * right weight).

        A node's residuals sum to 0, so their cumulative sum resets at every node boundary.
        """
        cumulative = self.moment.take(self.order)
        cumulative.cumsum(axis=1, out=cumulative)
        denominator = cumulative.real - (weight.cumsum() - weight).take(node)
        denominator *= np.where(is_valid, weight.take(node), np.inf) - denominator
        scores = np.square(cumulative.imag)
        scores /= denominator
        for feat_idx in self.tied_lines:
            values = self.values[feat_idx].take(self.order[feat_idx])
            scores[feat_idx, :-1] *= values[1:] - values[:-1] > MIN_GAP
        return scores
