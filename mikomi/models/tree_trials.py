"""Batched random forest training for many series: the NumPy kernel of the tuning and fitting tasks.

The trees match those of :func:`~mikomi.models.trees.grow_forest`, but each node is computed once.
``n_trees``, ``max_depth`` and ``min_split`` only set how many trees are averaged and where they are
pruned. Values of ``min_leaf`` share a node for as long as they choose the same splits. Equal-sized
nodes from any series form a rectangular array and are split together, largest first.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from mikomi.models.trees import (
    MIN_GAP,
    TIE_PRECISION,
    Forest,
    ForestParams,
    bootstrap_counts,
    draw_feature_priorities,
)

# These bound a task's memory. Smaller batches would be dominated by NumPy call overhead.
_ROWS_AT_ONCE = 7_000
_NODES_AT_ONCE = 12_000
# Up to this many rows, a sorting network over all nodes at once is faster than sorting each node.
_MAX_SWAP_SORT = 64


class Fold(NamedTuple):
    """Training rows, and the holdout rows used to score the forests."""

    x: np.ndarray
    y: np.ndarray
    held_x: np.ndarray
    held_y: np.ndarray


def compute_holdout_errors(
    folds: Sequence[Fold], grid: Sequence[ForestParams], seed: int
) -> np.ndarray:
    """Return the holdout mean squared errors, with shape (folds, parameter sets in ``grid``)."""
    min_leaf_values = sorted({params.min_leaf for params in grid})
    counts = sorted({params.n_trees for params in grid})
    limits = list(
        dict.fromkeys((params.max_depth, params.min_split) for params in grid)
    )
    count_idx, min_leaf_idx, limit_idx = np.transpose(
        [
            (
                counts.index(n_trees),
                min_leaf_values.index(min_leaf),
                limits.index((max_depth, min_split)),
            )
            for max_depth, min_leaf, min_split, n_trees in grid
        ]
    )
    errors = np.empty((len(folds), len(grid)))
    for group in _group_folds_by_shape(folds):
        batch = _FoldBatch(
            [folds[fold_idx] for fold_idx in group], min_leaf_values, counts[-1], seed
        )
        batch_errors = batch.mean_misses(limits, counts)
        for position, fold_idx in enumerate(group):
            fold_errors = batch_errors[
                count_idx,
                min_leaf_idx,
                position,
                : len(folds[fold_idx].held_y),
                limit_idx,
            ]
            errors[fold_idx] = np.square(fold_errors, order="C").mean(axis=1)
    return errors


def grow_forests(
    series: Sequence[tuple[np.ndarray, np.ndarray]],
    settings: Sequence[ForestParams],
    seed: int,
) -> list[Forest]:
    """Fit one forest per (features, targets) pair, using the matching entry of ``settings``."""
    folds = [Fold(x, y, x[:0], y[:0]) for x, y in series]
    forests = {}
    for group in _group_folds_by_shape(folds):
        group_params = [settings[fold_idx] for fold_idx in group]
        min_leaf_values = sorted({p.min_leaf for p in group_params})
        n_trees = max(p.n_trees for p in group_params)
        batch = _FoldBatch(
            [folds[fold_idx] for fold_idx in group], min_leaf_values, n_trees, seed
        )
        forests.update(zip(group, batch.forests(group_params)))
    return [forests[fold_idx] for fold_idx in range(len(folds))]


def _group_folds_by_shape(folds: Sequence[Fold]) -> Iterator[list[int]]:
    """Yield fold indices in size-bounded groups of similar shape, to reduce padding."""
    shapes = [
        (x.shape[1], *_classify_features(x)[:2].sum(axis=1), len(x)) for x, *_ in folds
    ]
    group, max_rows = [], 0
    for fold_idx in sorted(range(len(folds)), key=shapes.__getitem__):
        n_features, *_, n_rows = shapes[fold_idx]
        is_full = max(max_rows, n_rows) * (len(group) + 1) > _ROWS_AT_ONCE
        if group and (is_full or n_features != shapes[group[0]][0]):
            yield group
            group, max_rows = [], 0
        group.append(fold_idx)
        max_rows = max(max_rows, n_rows)
    if group:
        yield group


def _classify_features(x: np.ndarray) -> np.ndarray:
    """Return three feature masks: varying, varying with ties, and varying with inexact ties."""
    sorted_x = np.sort(x, axis=0)
    is_varying = sorted_x[-1] - sorted_x[0] > MIN_GAP
    gaps = sorted_x[1:] - sorted_x[:-1]
    is_tie = gaps <= MIN_GAP
    return is_varying & [
        is_varying,
        is_tie.any(axis=0),
        (is_tie & (gaps > 0)).any(axis=0),
    ]


class _Nodes(NamedTuple):
    """Equal-sized nodes, stored along the last axis of every array.

    Each entry of ``members`` bit-packs a row index and its weight. ``tree`` is the tree index
    across all folds. ``runs`` is a mask of the ``min_leaf`` values whose tree contains the node,
    and ``reached`` is a bitset of the holdout rows routed to it. ``link`` is twice the parent's ID,
    plus 1 for a right child, or -1 for a root.
    """

    members: np.ndarray
    tree: np.ndarray
    runs: np.ndarray
    reached: np.ndarray
    link: np.ndarray

    def take(self, indices: np.ndarray) -> _Nodes:
        return _Nodes(*(_take_unchecked(column, indices, -1) for column in self))

    def part(self, span: slice) -> _Nodes:
        return _Nodes(*(column[..., span] for column in self))


class _Splits(NamedTuple):
    """Splits of equal-sized nodes, stored along the last axis of every array.

    ``runs`` is a mask of the ``min_leaf`` values that choose the split. The first ``n_left`` of its
    ``members`` go to the left child. ``line`` is the feature slot's flat index across all folds.
    """

    node: np.ndarray
    runs: np.ndarray
    n_left: np.ndarray
    members: np.ndarray
    line: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray


class _FoldBatch:
    """Folds padded to a common shape.

    Each of the ``n_lines`` feature slots ranks a fold's rows by one feature, with equal values
    sharing a rank. Slots with tied values come first. Constant features only serve as padding. Rows
    are indexed in the sort order of the first varying feature.
    """

    def __init__(
        self,
        folds: Sequence[Fold],
        min_leaf_values: Sequence[int],
        n_trees: int,
        seed: int,
    ):
        feature_masks = np.array([_classify_features(fold.x) for fold in folds])
        n_varying, n_tied, _ = feature_masks.sum(axis=2).T
        self.leaves = min_leaf_values
        self.n_trees = n_trees
        self.n_lines = max(1, int(n_varying.max()))
        self.n_tied = self.n_lines - int((n_varying - n_tied).min())
        self.n_rows = max(len(fold.y) for fold in folds)
        n_holdout = max(len(fold.held_y) for fold in folds)
        shape = (self.n_lines, len(folds), self.n_rows)
        x, self.y = np.zeros(shape), np.zeros(shape[1:])
        self.held_x = np.zeros((n_holdout, *shape[:2]))
        self.held_y = np.zeros((len(folds), n_holdout))
        self.is_held = np.zeros((n_holdout, len(folds)), bool)
        self.weights = np.zeros((len(folds), n_trees, self.n_rows), np.int32)
        self.features = np.zeros(shape[:2], int)
        priorities = np.zeros((*shape[:2], n_trees), int)
        feature_priorities = draw_feature_priorities(
            folds[0].x.shape[1], n_trees, seed
        ).T
        samples = {
            n: bootstrap_counts(n, n_trees, seed)
            for n in {len(fold.y) for fold in folds}
        }
        for i, (fold, (is_varying, is_tied, _)) in enumerate(zip(folds, feature_masks)):
            features = np.argsort(~is_varying, kind="stable")[: self.n_lines]
            features = features[
                np.argsort((is_varying & ~is_tied)[features], kind="stable")
            ]
            order = np.argsort(fold.x[:, is_varying.argmax()], kind="stable")
            n, m, self.features[:, i] = len(fold.y), len(fold.held_y), features
            x[:, i, :n] = np.where(is_varying, fold.x[order], 0).T[features]
            self.y[i, :n], self.weights[i, :, :n] = fold.y[order], samples[n][:, order]
            self.held_x[:m, :, i], self.held_y[i, :m] = (
                fold.held_x[:, features],
                fold.held_y,
            )
            self.is_held[:m, i], priorities[:, i] = True, feature_priorities[features]

        self.is_close = np.take_along_axis(feature_masks[:, 2].T, self.features, axis=0)
        self.values = np.sort(x)
        ranks = np.empty(shape, int)
        is_new = self.values != np.roll(self.values, 1, axis=2)
        min_ranks = np.maximum.accumulate(is_new * np.arange(self.n_rows), axis=2)
        np.put_along_axis(ranks, x.argsort(), min_ranks, axis=2)
        # A sort key bit-packs a row's rank, its position among the node's members and its weight.
        self.sizes = np.count_nonzero(self.weights, axis=2).ravel()
        self.bits = int(self.weights.max()).bit_length()
        self.mask = (1 << self.bits) - 1
        self.rank_shift = self.bits + int(self.sizes.max() - 1).bit_length()
        key_dtype = np.min_scalar_type(
            self.n_rows * max(self.n_rows, 1 << self.rank_shift)
        )
        self.ranks = (
            (ranks << self.rank_shift).astype(key_dtype).reshape(self.n_lines, -1)
        )
        # Pack the slot into each priority's low bits, so the maximum identifies the slot to split on.
        self.line_bits = self.n_lines.bit_length()
        encoded = (
            priorities.reshape(self.n_lines, -1) << self.line_bits
            | np.c_[: self.n_lines]
        )
        self.preference = encoded.astype(np.min_scalar_type(encoded.max()))
        # Entry 0 gives splits between tied values a score of zero.
        self.reciprocals = np.append(0, 1 / np.arange(1, self.n_rows**2 // 4 + 1))
        self.scores = np.empty(0)

    def mean_misses(self, limits: Sequence[tuple], counts: Sequence[int]) -> np.ndarray:
        """Return the holdout errors (prediction minus target), averaged over trees.

        The result has shape (counts, ``min_leaf`` values, folds, holdout rows, limits).
        ``limits`` are pairs of ``max_depth`` and ``min_split``; ``counts`` are numbers of trees.
        """
        n_folds, n_holdout = self.held_y.shape
        leaf_ids = np.zeros(
            (len(self.leaves), self.n_trees, n_folds, n_holdout), np.int32
        )
        tree_offsets = (
            np.arange(self.n_trees) * n_folds + np.c_[:n_folds]
        ).ravel() * n_holdout
        node_groups, start = [], 0
        for nodes, mean, is_leaf, _ in self._grow(
            np.ones((len(leaf_ids), len(tree_offsets)), bool)
        ):
            node_offsets = _take_unchecked(tree_offsets, nodes.tree)
            for ids, leaf_mask in zip(leaf_ids, is_leaf):
                for row, node_idx in _iter_set_bits(nodes.reached * leaf_mask):
                    ids.ravel()[_take_unchecked(node_offsets, node_idx) + row] = (
                        start + node_idx
                    )
            node_groups.append((len(nodes.members), nodes.link >> 1, mean))
            start += len(mean)

        predictions, columns = _compute_node_predictions(node_groups, limits)
        targets = self.held_y[..., None].repeat(predictions.shape[1], axis=2)
        total = np.zeros((len(self.leaves), *targets.shape))
        errors = []
        for tree in range(self.n_trees):
            total += _take_unchecked(predictions, leaf_ids[:, tree], 0) - targets
            if tree + 1 in counts:
                errors.append(total / (tree + 1))
        return np.take(errors, columns, axis=-1)

    def forests(self, settings: Sequence[ForestParams]) -> list[Forest]:
        """Build each fold's full forest with its own settings. Folds must have no holdout rows."""
        bounded_settings = [
            (self.n_rows if depth is None else depth, *rest)
            for depth, *rest in settings
        ]
        max_depth, min_leaf, min_split, n_trees = np.transpose(bounded_settings).repeat(
            self.n_trees, axis=1
        )
        is_active = np.arange(len(n_trees)) % self.n_trees < n_trees
        # Entry 0 is the root depth; entry i + 1 is the depth of node i's children.
        depths, node_groups, all_splits = np.zeros(1, int), [], []

        def get_depth(nodes: _Nodes) -> np.ndarray:
            return _take_unchecked(depths, (nodes.link >> 1) + 1)

        def can_split(nodes: _Nodes) -> np.ndarray:
            meets_min_split = len(nodes.members) >= _take_unchecked(
                min_split, nodes.tree
            )
            return meets_min_split & (
                get_depth(nodes) < _take_unchecked(max_depth, nodes.tree)
            )

        min_leaf_mask = is_active & (np.c_[self.leaves] == min_leaf)
        for nodes, mean, _, splits in self._grow(min_leaf_mask, can_split):
            all_splits += [
                chunk._replace(node=chunk.node + len(depths) - 1) for chunk in splits
            ]
            node_groups.append(
                (nodes.tree, nodes.link, mean, np.full(len(mean), len(nodes.members)))
            )
            depths = np.concatenate([depths, get_depth(nodes) + 1])

        tree, link, value, size = map(np.concatenate, zip(*node_groups))
        feature = np.zeros(len(tree), np.int16)
        gain = np.zeros(len(tree))
        threshold = np.full(len(tree), np.inf)
        fold_idx = tree // self.n_trees
        for chunk in all_splits:
            feature[chunk.node] = _take_unchecked(self.features, chunk.line)
            threshold[chunk.node], gain[chunk.node] = chunk.threshold, chunk.gain
        sort_key = np.where(link < 0, tree, len(n_trees) + link)
        order = np.argsort(fold_idx * (sort_key.max() + 1) + sort_key)
        counts = np.bincount(fold_idx)
        child = np.empty(len(tree), np.int32)
        left = np.flatnonzero(link & 1 == 0)
        child[order] = np.arange(len(tree)) - (counts.cumsum() - counts).repeat(counts)
        child[link[left] >> 1] = child[left]
        columns = (feature, threshold, child, value, size, gain)
        parts = (
            np.split(_take_unchecked(column, order), counts.cumsum()[:-1])
            for column in columns
        )
        return [
            Forest(params.n_trees, *arrays) for params, *arrays in zip(settings, *parts)
        ]

    def _grow(
        self,
        min_leaf_mask: np.ndarray,
        can_split: Callable[[_Nodes], np.ndarray] | None = None,
    ) -> Iterator[tuple[_Nodes, np.ndarray, np.ndarray, list[_Splits]]]:
        """Yield nodes grouped by size, with their means, leaf masks per ``min_leaf``, and splits.

        Node IDs follow yield order. ``min_leaf_mask`` applies to the roots. If there are holdout
        rows, only the nodes they reach are grown.
        """
        pending, n_nodes = self._roots(min_leaf_mask), 0
        while pending:
            size = max(pending)
            candidates = _Nodes(
                *(np.concatenate(parts, axis=-1) for parts in zip(*pending.pop(size)))
            )
            is_splittable = candidates.runs[
                : np.searchsorted(self.leaves, size // 2, "right")
            ].any(axis=0)
            if can_split:
                is_splittable &= can_split(candidates)
            is_needed = candidates.reached.any(axis=0) | (len(candidates.reached) == 0)
            splittable, terminal = (
                np.flatnonzero(is_needed & mask)
                for mask in (is_splittable, ~is_splittable)
            )
            nodes = candidates.take(np.concatenate([splittable, terminal]))
            mean, *node_stats = self._measure(nodes)
            is_leaf, splits = nodes.runs.copy(), []
            for start in range(0, len(splittable), _NODES_AT_ONCE):
                span = slice(start, min(start + _NODES_AT_ONCE, len(splittable)))
                is_split, best_splits = self._split(
                    nodes.part(span), [stat[..., span] for stat in node_stats]
                )
                is_leaf[:, span] &= ~is_split
                splits.append(best_splits._replace(node=start + best_splits.node))
            yield nodes, mean, is_leaf, splits

            if splits:
                best_splits = _Splits(
                    *(np.concatenate(parts, axis=-1) for parts in zip(*splits))
                )
                for children in self._children(nodes, n_nodes, best_splits):
                    pending[len(children.members)].append(children)
            n_nodes += len(mean)

    def _roots(self, min_leaf_mask: np.ndarray) -> dict[int, list[_Nodes]]:
        roots = defaultdict(list)
        holdout_bits = _pack_bits(self.is_held)
        is_active = min_leaf_mask.any(axis=0)
        entries = self.weights.astype(np.min_scalar_type(self.n_rows << self.bits))
        entries |= np.arange(self.n_rows, dtype=entries.dtype) << self.bits
        for size in np.unique(self.sizes[is_active]).tolist():
            tree = np.flatnonzero(is_active & (self.sizes == size))
            tree_entries = entries.reshape(-1, self.n_rows).take(tree, axis=0).ravel()
            members = (
                tree_entries.compress(tree_entries & self.mask > 0)
                .reshape(-1, size)
                .T.copy()
            )
            reached = holdout_bits.take(tree // self.n_trees, axis=1)
            link = np.full(len(tree), -1)
            roots[size].append(
                _Nodes(members, tree, min_leaf_mask.take(tree, axis=1), reached, link)
            )
        return roots

    def _children(
        self, nodes: _Nodes, first_node_id: int, splits: _Splits
    ) -> Iterator[_Nodes]:
        """Yield the left and right children of ``splits`` in groups of equal-sized nodes."""
        holdout_values = _take_unchecked(
            self.held_x.reshape(-1, self.features.size), splits.line, 1
        )
        columns = (
            splits.node,
            splits.runs,
            splits.members,
            _pack_bits(holdout_values > splits.threshold),
        )
        order = np.argsort(splits.n_left, kind="stable")
        node_idx, min_leaf_mask, members, goes_right = (
            _take_unchecked(column, order, -1) for column in columns
        )
        tree = _take_unchecked(nodes.tree, node_idx)
        reached = _take_unchecked(nodes.reached, node_idx, 1)
        left = reached & ~goes_right
        right = reached & goes_right
        link = 2 * (first_node_id + node_idx)
        start = 0
        for n_left, stop in enumerate(np.bincount(splits.n_left).cumsum().tolist()):
            if stop > start:
                span, start = slice(start, stop), stop
                shared_fields = tree[span], min_leaf_mask[:, span]
                yield _Nodes(
                    members[:n_left, span], *shared_fields, left[:, span], link[span]
                )
                yield _Nodes(
                    members[n_left:, span],
                    *shared_fields,
                    right[:, span],
                    link[span] + 1,
                )

    def _measure(self, nodes: _Nodes) -> tuple[np.ndarray, ...]:
        """Return each node's mean, weight, weighted residual L1 norm and normalised residuals."""
        start = nodes.tree // self.n_trees * self.n_rows
        weights = nodes.members & self.mask
        first_y = _take_unchecked(
            self.y, start + (nodes.members.min(axis=0) >> self.bits)
        )
        residuals = _take_unchecked(self.y, start + (nodes.members >> self.bits))
        weight = weights.sum(axis=0, dtype=self.ranks.dtype)
        weights = weights.astype(float)
        residuals -= first_y
        offset = _column_sums(weights * residuals) / weight
        residuals -= offset
        residuals *= weights
        l1_norm = _column_sums(np.abs(residuals, out=weights))
        residuals /= np.where(l1_norm > 0, l1_norm, 1)
        return first_y + offset, weight, l1_norm, residuals

    def _split(
        self, nodes: _Nodes, node_stats: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, _Splits]:
        """Return a mask of the nodes split under each ``min_leaf``, and the deduplicated splits."""
        (size, width), fold_idx = nodes.members.shape, nodes.tree // self.n_trees
        weight, l1_norm, residuals = map(np.ascontiguousarray, node_stats)
        keys = np.empty((size, self.n_lines, width), self.ranks.dtype)
        for key, rows in zip(
            keys, (nodes.members >> self.bits) + fold_idx * self.n_rows
        ):
            self.ranks.take(rows, axis=1, out=key, mode="wrap")
        positions = np.arange(size, dtype=keys.dtype)[:, None] << self.bits
        keys |= (nodes.members & self.mask | positions)[:, None]
        keys = _batcher_sort(keys)
        scores, max_scores = self._scores(keys, fold_idx, residuals, weight)
        cuts = self._best_cuts(nodes, scores, max_scores)
        is_distinct = cuts >= 0
        for i in range(1, len(cuts)):
            is_distinct[i] &= (cuts[i] != cuts[:i]).all(axis=0)
        distinct_idx = np.flatnonzero(is_distinct)
        node_idx = distinct_idx - distinct_idx // width * width
        cut = _take_unchecked(cuts, distinct_idx)
        position = cut >> self.line_bits
        slot = cut & (1 << self.line_bits) - 1
        column = slot * width + node_idx
        slot = slot * len(self.y) + _take_unchecked(fold_idx, node_idx)
        gain = _take_unchecked(
            scores, position * scores[0].size + column
        ) * _take_unchecked(weight * l1_norm**2, node_idx)
        sorted_keys = _take_unchecked(keys.reshape(size, -1), column, 1)
        last_left = position * len(node_idx) + np.arange(len(node_idx))
        ranks = (
            _take_unchecked(
                sorted_keys, np.array([last_left, last_left + len(node_idx)])
            )
            >> self.rank_shift
        )
        lower, upper = _take_unchecked(
            self.values, slot * self.n_rows + ranks.astype(int)
        )
        threshold = (lower + upper) / 2 + MIN_GAP / 4
        min_leaf_mask = _take_unchecked(cuts, node_idx, 1) == cut
        members = _take_unchecked(
            nodes.members, self._entries(sorted_keys, node_idx, width)
        )
        n_left = (position + 1).astype(np.min_scalar_type(size))
        return cuts >= 0, _Splits(
            node_idx, min_leaf_mask, n_left, members, slot, threshold, gain
        )

    def _entries(self, keys: np.ndarray, node: np.ndarray, width: int) -> np.ndarray:
        """Decode sort ``keys`` into flat member indices for an array of shape (size, ``width``)."""
        positions = keys & (1 << self.rank_shift) - 1
        positions >>= self.bits
        flat_idx = positions.astype(node.dtype, copy=False)
        flat_idx *= width
        flat_idx += node
        return flat_idx

    def _scores(self, keys: np.ndarray, trial: np.ndarray, residuals, weight) -> tuple:
        """Score the split after each member: (left residual sum)^2 / (left weight * right weight).

        Also return, per ``min_leaf`` index, each feature slot's best score among the splits that no
        larger ``min_leaf`` allows. ``trial`` holds each node's fold index.
        """
        size, n_slots, width = keys.shape
        if self.scores.size < keys.size:
            self.scores = np.empty(2 * keys.size)
        keys = keys.reshape(size, -1)
        tied = slice(self.n_tied * width)
        scores = self.scores[: keys[1:].size].reshape(size - 1, -1)
        node = np.tile(
            np.arange(width, dtype=np.min_scalar_type(size * width)), n_slots
        )
        near_tie_idx = np.flatnonzero(_take_unchecked(self.is_close, trial, 1))
        starts = (
            near_tie_idx // width * self.y.size
            + _take_unchecked(trial, near_tie_idx % width) * self.n_rows
        )
        values = _take_unchecked(
            self.values,
            (_take_unchecked(keys, near_tie_idx, 1) >> self.rank_shift).astype(int)
            + starts,
        )
        is_close = values[1:] - values[:-1] <= MIN_GAP
        max_scores = {}
        left_sum = np.zeros(len(node))
        buffer = np.empty(len(node))
        left_weight = np.zeros_like(keys[0])
        weight = np.tile(weight, n_slots)
        for n_left, (score, key) in enumerate(zip(scores, keys), start=1):
            left_sum += residuals.take(
                self._entries(key, node, width), out=buffer, mode="wrap"
            )
            left_weight += key & self.mask
            denominator = weight - left_weight
            denominator *= left_weight
            denominator[tied] *= (
                key[tied] ^ keys[n_left, tied]
            ) >= 1 << self.rank_shift
            denominator[near_tie_idx[is_close[n_left - 1]]] = 0
            self.reciprocals.take(denominator, out=buffer, mode="wrap")
            buffer *= left_sum
            np.multiply(buffer, left_sum, out=score)
            min_leaf_idx = bisect_right(self.leaves, min(n_left, size - n_left)) - 1
            if min_leaf_idx in max_scores:
                np.maximum(
                    max_scores[min_leaf_idx], score, out=max_scores[min_leaf_idx]
                )
            else:
                max_scores[min_leaf_idx] = score.copy()
        return scores, max_scores

    def _best_cuts(
        self, nodes: _Nodes, scores: np.ndarray, max_scores: dict
    ) -> np.ndarray:
        """Return the best split's packed position and slot per ``min_leaf`` and node, -1 if none."""
        size, width = nodes.members.shape
        priorities = _take_unchecked(self.preference, nodes.tree, 1)
        cuts = np.full(nodes.runs.shape, -1)
        best_by_slot = np.zeros(priorities.shape)
        for min_leaf_idx, min_leaf in reversed(list(enumerate(self.leaves))):
            positions = range(min_leaf - 1, size - min_leaf)
            if not positions:
                continue
            if min_leaf_idx in max_scores:
                np.maximum(
                    best_by_slot,
                    max_scores[min_leaf_idx].reshape(best_by_slot.shape),
                    out=best_by_slot,
                )
            best_score = best_by_slot.max(axis=0)
            node_idx = np.flatnonzero(
                nodes.runs[min_leaf_idx] & (best_score > TIE_PRECISION**2)
            )
            tie_threshold = best_score * (1 - TIE_PRECISION)
            top_priority = _take_unchecked(
                ((best_by_slot >= tie_threshold).view(np.uint8) * priorities).max(
                    axis=0
                ),
                node_idx,
            )
            slot = top_priority.astype(int) & (1 << self.line_bits) - 1
            valid_scores = scores[positions.start : positions.stop]
            is_best = _take_unchecked(
                valid_scores, slot * width + node_idx, 1
            ) >= _take_unchecked(tie_threshold, node_idx)
            valid_positions = np.array(positions, np.min_scalar_type(size))[:, None]
            position = (is_best.view(np.uint8) * valid_positions).max(axis=0)
            cuts[min_leaf_idx, node_idx] = position.astype(int) << self.line_bits | slot
        return cuts


def _compute_node_predictions(
    node_groups: Sequence[tuple], limits: Sequence[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's prediction after pruning to ``limits``, and each limit's column index.

    ``node_groups`` holds (size, parent IDs, means) tuples. Depth limits that no path exceeds share
    a column.
    """
    counts = [len(mean) for _, _, mean in node_groups]
    sizes = np.repeat([size for size, _, _ in node_groups], counts)
    stops = np.cumsum(counts)
    # The extra last entry is a sentinel for the parent of the roots.
    depths = np.full(len(sizes) + 1, -1)
    spans = list(map(slice, stops - counts, stops))
    for span, (_, parent, _) in zip(spans, node_groups):
        depths[span] = depths.take(parent) + 1
    deepest = depths.max()
    effective_limits = [
        (deepest if depth is None else min(depth, deepest), size)
        for depth, size in limits
    ]
    distinct_limits, columns = np.unique(effective_limits, axis=0, return_inverse=True)
    max_depth, min_split = distinct_limits.T
    is_too_deep = np.c_[: deepest + 1] > max_depth
    is_too_small = np.c_[: sizes[0] + 1] < min_split
    predictions = np.concatenate([mean for _, _, mean in node_groups])[:, None].repeat(
        len(distinct_limits), axis=1
    )
    for span, (_, parent, _) in zip(spans, node_groups):
        is_pruned = _take_unchecked(is_too_deep, depths[span], 0) | _take_unchecked(
            is_too_small, _take_unchecked(sizes, parent), 0
        )
        is_pruned[parent < 0] = False
        np.putmask(
            predictions[span], is_pruned, _take_unchecked(predictions, parent, 0)
        )
    return predictions, columns.ravel()


def _column_sums(values: np.ndarray) -> np.ndarray:
    """Sum each column in row order, so that rounding does not depend on the number of columns."""
    return sum(values[1:], values[0])


def _take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Take ``values`` at ``indices`` without bounds checking. The indices must be valid."""
    return values.take(indices, axis, mode="wrap")


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack every eight rows of ``flags`` into one row of bytes."""
    bits = np.zeros((-(-len(flags) // 8), flags.shape[1]), np.uint8)
    for row, flag in enumerate(flags.view(np.uint8)):
        bits[row // 8] |= flag * (1 << row % 8)
    return bits


def _iter_set_bits(bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row and column indices of the set flags packed by :func:`_pack_bits`."""
    for byte_idx, byte in enumerate(bits):
        columns = np.flatnonzero(byte > 0)
        byte = _take_unchecked(byte, columns)
        while len(columns):
            yield np.bitwise_count(~byte & (byte - 1)).astype(
                int
            ) + 8 * byte_idx, columns
            byte &= byte - 1
            remaining = np.flatnonzero(byte > 0)
            byte = _take_unchecked(byte, remaining)
            columns = _take_unchecked(columns, remaining)


def _batcher_sort(keys: np.ndarray) -> np.ndarray:
    """Return ``keys`` sorted along axis 0 by Batcher's merge exchange. May overwrite the input."""
    if len(keys) > _MAX_SWAP_SORT or keys[0].size < 16 * len(keys):
        return np.sort(keys, axis=0)
    rows, buffer = list(keys), np.empty_like(keys[0])
    strides = [1 << power for power in reversed(range((len(keys) - 1).bit_length()))]
    for i, stride in enumerate(strides):
        for distance, expected_bit in [
            (stride, 0),
            *((prev_stride - stride, stride) for prev_stride in strides[:i]),
        ]:
            for low in range(len(keys) - distance):
                if low & stride == expected_bit:
                    pair = rows[low], rows[low + distance]
                    rows[low], buffer = np.minimum(*pair, out=buffer), pair[0]
                    np.maximum(*pair, out=pair[1])
    return np.array(rows)
