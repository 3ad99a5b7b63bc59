"""Train a random forest on pre-aggregated rows, so cost scales with the number of non-empty grid cells, not rows.

The algorithm follows MLlib: Poisson bootstrap, per-node feature subsampling, best Gini split, and pruning of sibling
leaves that predict the same class. A sum of Poisson variables is Poisson, so sampling once per cell is equivalent to
sampling once per row. Training is distributed as in PLANET (Panda et al., 2009):

1. Cells are stored in blocks. Large nodes are split using histograms aggregated across blocks.
2. The cells of smaller nodes are shuffled by tree and node, and each subtree is grown to its leaves in a single task.
3. The nodes are grouped by tree and pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from ledgersift.operators.cells import NODE, child_places, in_blocks, summed_by_key
from ledgersift.workspace import get_target_partition_count

CELLS_PER_BLOCK = 32_768
CELLS_PER_BRANCH = 250_000
_CELLS_PER_TASK = 4_000_000


class _BootstrapSample(NamedTuple):
    """The cells in one tree's bootstrap sample, with each cell's current node and sampled row count."""

    node: np.ndarray
    label: np.ndarray
    rows: np.ndarray
    bins: np.ndarray

    def take(self, indices: np.ndarray) -> _BootstrapSample:
        return _BootstrapSample(*(column.take(indices, axis=0) for column in self))

    def bins_on(self, axis: np.ndarray) -> np.ndarray:
        return self.bins.ravel().take(
            np.arange(0, self.bins.size, self.bins.shape[1]) + axis
        )

    def below(self, level: np.ndarray) -> _BootstrapSample:
        """Route cells through the splits in ``level`` to their child nodes, dropping cells whose node is not split."""
        node_idx = np.minimum(level["no"].searchsorted(self.node), len(level) - 1)
        right_bin = level["right_bin"].take(node_idx)
        routed = self._replace(
            node=2 * self.node
            + (self.bins_on(level["axis"].take(node_idx)) >= right_bin)
        )
        return routed.take(
            np.flatnonzero((right_bin > 0) & (level["no"].take(node_idx) == self.node))
        )


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters. ``bin_columns`` lists the binned features, whose values are less than ``n_bins``."""

    bin_columns: Sequence[str]
    n_bins: int
    max_depth: int
    features_per_split: int
    min_rows_per_child: int
    class_weights: tuple[float, float]
    seed: int

    def bootstrap(
        self,
        tree_no: int,
        block_no: int,
        label: np.ndarray,
        count: np.ndarray,
        bins: np.ndarray,
    ) -> _BootstrapSample:
        """Draw a tree's bootstrap sample from one block. The sample is deterministic across passes."""
        row_counts = _times_drawn(
            count, np.random.default_rng([self.seed % 2**64, 0, tree_no, block_no])
        )
        sample = _BootstrapSample(
            np.ones(len(row_counts), np.int64),
            label,
            row_counts.astype(np.min_scalar_type(row_counts.max())),
            bins,
        )
        return sample.take(np.flatnonzero(row_counts))

    def grow_branch(
        self, tree_no: int, root: int, parts: Iterable[tuple]
    ) -> np.ndarray:
        """Grow the subtree at ``root`` and return its nodes. ``parts`` holds the subtree's cells from each block."""
        label, row_counts, bins = map(np.concatenate, zip(*parts))
        sample = _BootstrapSample(
            np.full(len(row_counts), root), label, row_counts, bins
        )
        node_ids = np.array([root])
        levels = []
        while len(node_ids):
            levels.append(
                self.best_splits(node_ids, *self.histogram(tree_no, node_ids, sample))
            )
            sample = sample.below(levels[-1])
            node_ids = _child_node_ids(levels[-1])
        return np.concatenate(levels)

    def histogram(
        self, tree_no: int, node_ids: np.ndarray, sample: _BootstrapSample
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count rows by (node, candidate feature, bin, label), returning sorted mixed-radix keys and their counts."""
        rng = np.random.default_rng([self.seed % 2**64, 1, tree_no, node_ids[0]])
        n_features = len(self.bin_columns)
        candidate_features = rng.random((len(node_ids), n_features)).argsort(axis=1)[
            :, : self.features_per_split
        ]
        node_idx = node_ids.searchsorted(sample.node)
        keys = []
        for axis in candidate_features.T:
            bin_offsets = (np.arange(len(node_ids)) * n_features + axis) * self.n_bins
            keys.append(
                2 * (bin_offsets.take(node_idx) + sample.bins_on(axis.take(node_idx)))
                + sample.label
            )
        return summed_by_key(
            np.concatenate(keys), np.tile(sample.rows.astype(float), len(keys))
        )

    def best_splits(
        self, node_ids: np.ndarray, keys: np.ndarray, row_counts: np.ndarray
    ) -> np.ndarray:
        """Find the best split for each node in a level's histogram. Ties go to the first feature and lowest bin."""
        bin_keys, bin_idx = np.unique(keys // 2, return_inverse=True)
        prefix_sums = np.zeros((2, len(bin_keys) + 1))
        prefix_sums[keys % 2, bin_idx + 1] = row_counts
        prefix_sums = prefix_sums.cumsum(axis=1)
        feature_keys = bin_keys // self.n_bins
        left = (
            prefix_sums[:, 1:] - prefix_sums[:, feature_keys.searchsorted(feature_keys)]
        )
        right = (
            prefix_sums[:, feature_keys.searchsorted(feature_keys, "right")]
            - prefix_sums[:, 1:]
        )
        is_valid_split = np.minimum(left.sum(axis=0), right.sum(axis=0)) >= max(
            self.min_rows_per_child, 1
        )

        weighted_counts = (
            np.array([left, right, left + right])
            * np.array(self.class_weights)[:, None]
        )
        weight = weighted_counts.sum(axis=1)
        positive_rate = np.divide(
            weighted_counts[:, 1], weight, out=np.zeros_like(weight), where=weight > 0
        )
        gain = (
            2
            * weight[0]
            * weight[1]
            / weight[2]
            * (positive_rate[0] - positive_rate[1]) ** 2
        )
        gain *= is_valid_split & (node_ids[0] < 2**self.max_depth)

        node_idx, axis = np.divmod(feature_keys, len(self.bin_columns))
        node_offsets = node_idx.searchsorted(np.arange(len(node_ids)))
        max_gain_idx = np.flatnonzero(
            gain == np.maximum.reduceat(gain, node_offsets)[node_idx]
        )
        best_idx = max_gain_idx[max_gain_idx.searchsorted(node_offsets)]
        level = np.empty(len(node_ids), NODE)
        level["no"], level["axis"], level["value"], level["gain"] = (
            node_ids,
            axis[best_idx],
            positive_rate[2, best_idx],
            gain[best_idx],
        )
        level["right_bin"] = np.where(
            gain[best_idx] > 0, bin_keys[best_idx] % self.n_bins + 1, 0
        )
        return level


def grow_forest(
    rules: TreeParams, cells_df: DataFrame, n_trees: int
) -> RDD[tuple[int, np.ndarray]]:
    """Train a random forest and return an RDD of (tree number, nodes sorted by id).

    ``cells_df`` must be materialized and have label and ``count`` columns.
    """
    n_cells = cells_df.count()
    blocks = in_blocks(
        cells_df, rules.bin_columns, rules.n_bins, math.ceil(n_cells / CELLS_PER_BLOCK)
    )
    top_levels = {tree_no: [] for tree_no in range(n_trees)}
    large_nodes, subtree_roots = dict.fromkeys(top_levels, np.array([1])), {
        tree_no: [] for tree_no in top_levels
    }
    while large_nodes:
        for tree_no, level, cell_counts in _split_large_nodes(
            rules, blocks, top_levels, large_nodes
        ).collect():
            top_levels[tree_no].append(level)
            subtree_roots[tree_no].append(
                _child_node_ids(level[cell_counts <= CELLS_PER_BRANCH])
            )
            large_nodes[tree_no] = _child_node_ids(
                level[cell_counts > CELLS_PER_BRANCH]
            )
        large_nodes = {
            tree_no: node_ids
            for tree_no, node_ids in large_nodes.items()
            if len(node_ids)
        }

    def key_by_subtree(block: tuple) -> Iterator[tuple[tuple[int, int], tuple]]:
        for tree_no, levels in top_levels.items():
            sample = rules.bootstrap(tree_no, *block)
            for level, roots in zip(levels, subtree_roots[tree_no]):
                sample = sample.below(level)
                for root in roots.tolist():
                    yield (tree_no, root), sample.take(
                        np.flatnonzero(sample.node == root)
                    )[1:]

    n_partitions = get_target_partition_count(cells_df.sparkSession)
    cells_by_subtree = blocks.flatMap(key_by_subtree).groupByKey(
        max(n_partitions, n_cells * n_trees // _CELLS_PER_TASK)
    )
    subtree_nodes = cells_by_subtree.map(
        lambda kv: (kv[0][0], rules.grow_branch(*kv[0], kv[1]))
    )
    top_nodes = blocks.context.parallelize(
        [(tree_no, np.concatenate(levels)) for tree_no, levels in top_levels.items()], 1
    )
    return (
        subtree_nodes.union(top_nodes).groupByKey(n_partitions).mapValues(_prune_tree)
    )


def gini_importances(trees: Iterable[np.ndarray], n_features: int) -> np.ndarray:
    """Return each feature's fraction of a tree's total gain, averaged over the trees with at least one split."""
    gains = np.array(
        [np.bincount(nodes["axis"], nodes["gain"], n_features) for nodes in trees]
    )
    gains = gains[gains.any(axis=1)]
    return (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(len(gains), 1)


def _split_large_nodes(
    rules: TreeParams,
    blocks: RDD[tuple],
    top_levels: dict[int, list],
    large_nodes: dict[int, np.ndarray],
) -> RDD[tuple]:
    """Split ``large_nodes`` using distributed histograms, returning (tree number, splits, cell counts) per tree."""

    def build_histograms(block: tuple) -> Iterator[tuple[int, tuple]]:
        for tree_no, node_ids in large_nodes.items():
            sample = rules.bootstrap(tree_no, *block)
            for level in top_levels[tree_no]:
                sample = sample.below(level)
            sample = sample.take(np.flatnonzero(np.isin(sample.node, node_ids)))
            cell_counts = np.bincount(
                node_ids.searchsorted(sample.node), minlength=len(node_ids)
            )
            yield tree_no, (cell_counts, *rules.histogram(tree_no, node_ids, sample))

    def merge_histograms(left: tuple, right: tuple) -> tuple:
        return left[0] + right[0], *summed_by_key(
            *map(np.concatenate, zip(left[1:], right[1:]))
        )

    def find_splits(tree_stats: tuple[int, tuple]) -> tuple:
        tree_no, (cell_counts, *histogram) = tree_stats
        return tree_no, rules.best_splits(large_nodes[tree_no], *histogram), cell_counts

    return (
        blocks.flatMap(build_histograms)
        .reduceByKey(
            merge_histograms, min(len(large_nodes), blocks.context.defaultParallelism)
        )
        .map(find_splits)
    )


def _times_drawn(count: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    return rng.poisson(count)


def _child_node_ids(level: np.ndarray) -> np.ndarray:
    return (2 * level["no"][level["right_bin"] > 0, None] + [0, 1]).ravel()


def _prune_tree(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Sort a tree's nodes by id and prune splits whose leaves all predict the same class."""
    nodes = np.concatenate(list(parts))
    nodes = nodes[nodes["no"].argsort()]
    while True:
        children = child_places(nodes)
        is_leaf = nodes["right_bin"] == 0
        predictions = nodes["value"][children] > 0.5
        is_prunable = (
            ~is_leaf
            & is_leaf[children].all(axis=1)
            & (predictions[:, 0] == predictions[:, 1])
        )
        if not is_prunable.any():
            return nodes
        nodes["right_bin"][is_prunable] = nodes["gain"][is_prunable] = 0
        nodes = np.delete(nodes, children[is_prunable].ravel())
