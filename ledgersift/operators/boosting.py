"""Train gradient-boosted trees on pre-aggregated rows, so cost scales with non-empty grid cells, not rows.

The algorithm follows MLlib with log loss: the first tree fits the labels encoded as -1 and 1, and each later tree fits
the negative gradient. Rows are subsampled per tree and features per node. One binomial draw per cell is equivalent to
one Bernoulli trial per row.

Cells and their margins stay on the executors in blocks. Each task returns one set of feature-pair histograms for all
its blocks, with size bounded by the number of bins. These also give the histograms of both children of any split, so
one Spark job grows two tree levels.
"""

from __future__ import annotations

import functools
import gc
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from ledgersift.functions.features import LABEL
from ledgersift.operators.cells import NODE, in_blocks

CELLS_PER_BLOCK = 40_000

# Trees are stored as complete binary trees during training, which is only practical for shallow trees.
MAX_DEPTH = 10

_MOST_BLOCKS_PER_TASK = 25

_TREES_PER_MARGIN_UPDATE = 4
_TREES_PER_CHECKPOINT = 24

# Differences between child means below this tolerance are treated as rounding error.
_SMALLEST_GAP = 1e-8


class BoostingParams(NamedTuple):
    """Boosting hyperparameters. ``bin_columns`` lists the binned features, whose values are less than ``n_bins``."""

    bin_columns: Sequence[str]
    n_bins: int
    max_depth: int
    features_per_split: int
    learning_rate: float
    row_share: float
    class_weights: tuple[float, float]
    seed: int


def boost(rules: BoostingParams, cells_df: DataFrame, n_trees: int) -> list[np.ndarray]:
    """Train gradient-boosted trees and return each tree's nodes sorted by id.

    ``cells_df`` must be materialized and have label and ``count`` columns.
    """
    n_blocks = math.ceil(cells_df.count() / CELLS_PER_BLOCK)
    parallelism = cells_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = math.ceil(
        n_blocks / min(math.ceil(n_blocks / parallelism), _MOST_BLOCKS_PER_TASK)
    )
    blocks = in_blocks(
        cells_df, rules.bin_columns, rules.n_bins, n_blocks, n_tasks
    ).map(_init_margins)
    unit = _histogram_unit(rules, cells_df)
    trees = []
    pending_trees = []
    try:
        for tree_no in range(n_trees):
            previous_blocks, should_checkpoint = (
                blocks,
                tree_no % _TREES_PER_CHECKPOINT == 0,
            )
            if should_checkpoint or len(pending_trees) == _TREES_PER_MARGIN_UPDATE:
                blocks, pending_trees = (
                    previous_blocks.map(
                        functools.partial(_update_margins, pending_trees)
                    ).cache(),
                    [],
                )
            if should_checkpoint:
                blocks.checkpoint()
            trees.append(_grow_tree(rules, blocks, pending_trees, tree_no, unit))
            pending_trees.append(trees[-1])
            if previous_blocks is not blocks:
                previous_blocks.unpersist()
    finally:
        blocks.unpersist()
    return [_compact_tree(tree, rules.n_bins) for tree in trees]


def _histogram_unit(rules: BoostingParams, cells_df: DataFrame) -> float:
    """Return the fixed-point unit for histogram sums.

    It is a power of two chosen so that the largest possible sum, four times the total weight, just fits in 63 bits.
    Summing integers is exact, so the trees do not depend on how blocks are partitioned across tasks.
    """
    total_weight = sum(
        rules.class_weights[int(label)] * n_rows
        for label, n_rows in cells_df.groupBy(LABEL).sum("count").take(2)
    )
    return 2.0 ** (math.frexp(total_weight)[1] - 60)


def _grow_tree(
    rules: BoostingParams,
    blocks: RDD[tuple],
    recent: list[np.ndarray],
    tree_no: int,
    unit: float,
) -> np.ndarray:
    """Grow a complete binary tree with node ``i`` at index ``i``.

    Placeholder nodes below a leaf have ``no`` set to 0 and inherit the leaf's value.
    """
    tree = np.zeros(2 ** (rules.max_depth + 1), NODE)
    n_features = len(rules.bin_columns)
    tree["no"][1], tree["right_bin"] = 1, rules.n_bins
    rng = np.random.default_rng([rules.seed % 2**64, 1, tree_no])
    is_candidate = (
        rng.random((len(tree), n_features)).argsort(axis=1) < rules.features_per_split
    )
    for depth in range(0, rules.max_depth, 2):
        build_histograms = functools.partial(
            _pair_histograms, rules, recent, tree_no, tree[: 2 << depth], unit
        )
        partition_results = blocks.mapPartitions(build_histograms).collect()
        pairs = {
            pair: [
                *map(
                    np.concatenate, zip(*(result[pair] for result in partition_results))
                )
            ]
            for pair in partition_results[0]
        }
        _split_level(
            tree, depth, is_candidate, unit * _sums_of_nodes(rules, depth, pairs)
        )
        if depth + 1 < rules.max_depth:
            _split_level(
                tree,
                depth + 1,
                is_candidate,
                unit * _child_histograms(rules, depth, pairs, tree),
            )
    tree["value"] *= rules.learning_rate if tree_no else 1.0
    return tree


def _sums_of_nodes(rules: BoostingParams, depth: int, pairs: dict) -> np.ndarray:
    """Sum the weight and weighted target by node, feature and bin from one level's feature-pair histograms."""
    histogram = np.zeros(
        (2, 1 << depth, len(rules.bin_columns), rules.n_bins), np.int64
    )
    for axis in range(len(rules.bin_columns)):
        node_idx, feature_bins, _, *stats = pairs[axis, axis]
        _accumulate_histogram(histogram, node_idx, axis, feature_bins, stats)
    return histogram


def _child_histograms(
    rules: BoostingParams, depth: int, pairs: dict, tree: np.ndarray
) -> np.ndarray:
    """Derive the next level's histograms from the feature pairs that include each node's split feature."""
    histogram = np.zeros(
        (2, 2 << depth, len(rules.bin_columns), rules.n_bins), np.int64
    )
    level = tree[1 << depth : 2 << depth]
    for split_axis, axis in itertools.product(
        set(level["axis"].tolist()), range(len(rules.bin_columns))
    ):
        node_idx, bins_a, bins_b, *stats = pairs[
            min(split_axis, axis), max(split_axis, axis)
        ]
        split_bins, feature_bins = (
            (bins_a, bins_b) if split_axis < axis else (bins_b, bins_a)
        )
        matching_idx = np.flatnonzero((level["axis"] == split_axis).take(node_idx))
        parent = node_idx[matching_idx].astype(np.intp)
        child = 2 * parent + (
            split_bins[matching_idx] >= level["right_bin"].take(parent)
        )
        _accumulate_histogram(
            histogram,
            child,
            axis,
            feature_bins[matching_idx],
            [stat[matching_idx] for stat in stats],
        )
    return histogram


def _accumulate_histogram(
    histogram: np.ndarray,
    place: np.ndarray,
    axis: int,
    bins: np.ndarray,
    stats: list[np.ndarray],
) -> None:
    keys = (place.astype(np.intp) * histogram.shape[2] + axis) * histogram.shape[
        3
    ] + bins
    for total, stat in zip(histogram, stats):
        np.add.at(total.ravel(), keys, stat)


def _split_level(
    tree: np.ndarray, depth: int, is_candidate: np.ndarray, histogram: np.ndarray
) -> None:
    """Apply the best split to each node at ``depth``, updating ``tree`` in place.

    ``histogram`` holds the weight and weighted target per node, feature and bin.
    """
    node_ids = np.arange(1 << depth, 2 << depth)
    n_bins = histogram.shape[3]
    left = histogram.cumsum(axis=3)
    right = histogram[..., ::-1].cumsum(axis=3)[..., ::-1]
    left_mean, right_mean = (
        weighted_target / np.where(weight > 0, weight, 1.0)
        for weight, weighted_target in (left, right)
    )
    mean_diff = left_mean[..., :-1] - right_mean[..., 1:]
    is_valid_split = (
        is_candidate[node_ids, :, None]
        & (tree["no"][node_ids, None, None] > 0)
        & (np.abs(mean_diff) > _SMALLEST_GAP)
    )
    gain = (
        left[0, ..., :-1] * right[0, ..., 1:] * mean_diff**2 * is_valid_split
    ).reshape(len(node_ids), -1)

    if depth == 0:
        tree["value"][1] = left_mean[0, 0, -1]
    tree["value"][2 << depth : 4 << depth] = tree["value"][node_ids].repeat(2)
    split_idx = np.flatnonzero(gain.max(axis=1) > 0)
    axis, last_left_bin = np.divmod(gain.argmax(axis=1)[split_idx], n_bins - 1)
    tree["axis"][node_ids[split_idx]], tree["right_bin"][node_ids[split_idx]] = (
        axis,
        last_left_bin + 1,
    )
    for side, means in enumerate((left_mean, right_mean)):
        children = 2 * node_ids[split_idx] + side
        tree["no"][children], tree["value"][children] = (
            children,
            means[split_idx, axis, last_left_bin + side],
        )


def _pair_histograms(
    rules: BoostingParams,
    recent: list[np.ndarray],
    tree_no: int,
    top: np.ndarray,
    unit: float,
    blocks: Iterable[tuple],
) -> Iterator[dict[tuple[int, int], tuple[np.ndarray, ...]]]:
    """Build a sparse histogram for each feature pair from one partition's blocks.

    Each entry holds a node's index in the last level of ``top``, the two bins, and the sampled rows' total weight and
    weighted target in fixed-point units. Pairing a feature with itself gives its single-feature histogram.
    """
    # Workers run garbage collection after every task, and scanning all imported modules takes longer than this task.
    if not gc.get_freeze_count():
        gc.freeze()
    samples = [
        _sample_cells(rules, tree_no, top, unit, _update_margins(recent, block))
        for block in blocks
    ]
    if not samples:
        return
    node_idx, columns, *stats = (
        np.concatenate(parts, axis=-1) for parts in zip(*samples)
    )
    bins_per_feature = [int(column.max()) + 1 for column in columns]
    histograms = {}
    for axis_a, n_bins_a in enumerate(bins_per_feature):
        base_keys = node_idx.astype(np.intp) * n_bins_a + columns[axis_a]
        for axis_b in range(axis_a, len(bins_per_feature)):
            keys = (
                base_keys
                if axis_b == axis_a
                else base_keys * bins_per_feature[axis_b] + columns[axis_b]
            )
            keys, *totals = _integer_sums_by_key(keys, stats)
            keys, bins_b = (
                (keys, keys % n_bins_a)
                if axis_b == axis_a
                else np.divmod(keys, bins_per_feature[axis_b])
            )
            entry_node_idx, bins_a = np.divmod(keys, n_bins_a)
            histograms[axis_a, axis_b] = (
                entry_node_idx.astype(node_idx.dtype),
                *np.array([bins_a, bins_b], columns.dtype),
                *totals,
            )
    yield histograms


def _sample_cells(
    rules: BoostingParams, tree_no: int, top: np.ndarray, unit: float, block: tuple
) -> tuple:
    """Subsample a block's rows for one tree.

    Returns each cell's node index in the last level of ``top``, its bins, and its sampled weight and weighted target.
    """
    block_no, label, count, columns, margin = block
    row_counts = np.random.default_rng(
        [rules.seed % 2**64, 0, tree_no, block_no]
    ).binomial(count, rules.row_share)
    signed_label = 2.0 * label - 1
    weight = row_counts * np.divide(rules.class_weights, unit).take(label)
    weighted_target = weight * (
        4 * signed_label / (1 + np.exp(2 * signed_label * margin))
        if tree_no
        else signed_label
    )
    stats = (np.rint(stat).astype(np.int64) for stat in (weight, weighted_target))
    return _route_to_last_level(top, columns) - len(top) // 2, columns, *stats


def _integer_sums_by_key(
    keys: np.ndarray, stats: list[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Sum ``stats`` exactly by key, dropping keys whose first total is 0. Dense key ranges avoid a sort."""
    unique_keys, size = None, keys.max() + 1
    if size > 8 * len(keys):
        unique_keys, keys = np.unique(keys, return_inverse=True)
        size = len(unique_keys)
    totals = np.zeros((len(stats), size), np.int64)
    for total, stat in zip(totals, stats):
        np.add.at(total, keys, stat)
    nonzero_idx = np.flatnonzero(totals[0] != 0)
    return (
        nonzero_idx if unique_keys is None else unique_keys[nonzero_idx]
    ), *totals.take(nonzero_idx, axis=1)


def _init_margins(block: tuple) -> tuple:
    """Return the block with its bins transposed to one row per feature and its margins initialized to 0."""
    block_no, label, count, bins = block
    return (
        block_no,
        label,
        count.astype(np.min_scalar_type(-1 - count.max())),
        bins.T.copy(),
        np.zeros(len(label)),
    )


def _update_margins(trees: list[np.ndarray], block: tuple) -> tuple:
    """Return the block with the trees' predictions added to its margins."""
    *rest, columns, margin = block
    return (
        *rest,
        columns,
        sum(
            (tree["value"].take(_route_to_last_level(tree, columns)) for tree in trees),
            margin,
        ),
    )


def _route_to_last_level(tree: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the id of the node that each cell reaches in the last level of a complete tree.

    For shallow trees, a vectorized comparison of byte columns per node is faster than looking up each cell's split.
    """
    cell_nodes = np.ones(columns.shape[1], np.min_scalar_type(len(tree) - 1))
    axis = tree["axis"].tolist()
    right_bin = tree["right_bin"].tolist()
    is_split = tree["no"][::2].tolist()
    for depth in range(len(tree).bit_length() - 2):
        goes_right = np.zeros(len(cell_nodes), bool)
        for node_id in range(1 << depth, 2 << depth):
            if is_split[node_id]:
                goes_right |= (cell_nodes == node_id) & (
                    columns[axis[node_id]] >= right_bin[node_id]
                )
        cell_nodes += cell_nodes + goes_right.view(np.uint8)
    return cell_nodes


def _compact_tree(tree: np.ndarray, n_bins: int) -> np.ndarray:
    nodes = tree[tree["no"] > 0]
    nodes["right_bin"] %= n_bins
    return nodes
