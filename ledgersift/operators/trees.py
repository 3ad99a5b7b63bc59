"""Flat-array representation of fitted decision trees, used to persist and apply all three models.

Scoring is a map-only operation. Small trees use leaf bitsets instead of traversal: each feature value eliminates some
leaves until one per tree remains. For large trees, an Arrow batch traverses the top levels of all trees at once using
row bitsets, then the deeper levels one tree at a time. Rows that fall on the same side of every split threshold are
scored only once per task.
"""

from __future__ import annotations

import functools
import itertools
import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    nanvl,
    pandas_udf,
    struct,
    xxhash64,
)

from ledgersift.operators.joins import join_materialized
from ledgersift.workspace import (
    materialize,
    create_small_dataframe,
    repartition_across_cores,
)

TREE_SCHEMA = """tree_no bigint, features array<string>,
    axis array<bigint>, cut array<double>, children array<bigint>, value array<double>"""

# A row's decision path through this many levels fits in one byte.
_TOP_LEVELS = 8
_ROWS_AT_ONCE = 5120

# The leaf bitsets for this many rows fit in the CPU cache.
_SETS_AT_ONCE = 64

# Each task caches the totals of about this many cells, at 16 bytes each. Other cells are recomputed when they occur.
_CELLS_REMEMBERED = 2**20

# Above this average number of leaves per tree, traversal is faster and needs no extra lookup tables.
_MAX_LEAVES_IN_SETS = 256
_MAX_LEAF_SET_BYTES = 2**26

# In standard deviations. Narrower boxes prune more rows, but there are more boxes to compute bounds for.
_BOX_WIDTH = 0.25


class Tree(NamedTuple):
    """A decision tree rooted at node 0. Node ``i`` sends a row to ``children[2i + 1]`` if feature ``axis[i]`` exceeds
    the threshold ``cut[i]``, otherwise to ``children[2i]``. A leaf has a ``value`` and lists itself as both children.
    """

    axis: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    value: np.ndarray

    @property
    def is_split(self) -> np.ndarray:
        """Boolean mask of the internal (non-leaf) nodes."""
        return self.children[::2] != self.children[1::2]

    def leaf_values(self, samples: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of a C-ordered matrix, traversing from that row's starting ``node``."""
        flat_samples = samples.ravel()
        result = self.value.take(node)
        is_split = self.is_split
        active_rows = np.flatnonzero(is_split.take(node))
        row_offsets = active_rows * samples.shape[1]
        node = node.take(active_rows)
        while len(node):
            for _ in range(2):
                goes_right = flat_samples.take(
                    row_offsets + self.axis.take(node)
                ) > self.cut.take(node)
                node = self.children.take(2 * node + goes_right)
            is_active = is_split.take(node)
            if 2 * np.count_nonzero(is_active) < len(node):
                result[row_offsets // samples.shape[1]] = self.value.take(node)
                row_offsets = row_offsets[is_active]
                node = node[is_active]
        return result

    def value_range(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the min and max leaf value in each bounding box. ``low`` and ``high`` have one row per feature."""
        mins, maxs = bounds = np.full((2, low.shape[1]), [[np.inf], [-np.inf]])
        stack = [(0, np.arange(low.shape[1]))]
        while stack:
            node, boxes = stack.pop()
            left, right = self.children[2 * node : 2 * node + 2]
            axis = self.axis[node]
            threshold = self.cut[node]
            value = self.value[node]
            if left == right:
                mins[boxes], maxs[boxes] = np.minimum(mins[boxes], value), np.maximum(
                    maxs[boxes], value
                )
            elif len(boxes):
                stack += [
                    (left, boxes[low[axis][boxes] <= threshold]),
                    (right, boxes[high[axis][boxes] > threshold]),
                ]
        return bounds


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A tree ensemble over named feature columns."""

    features: tuple[str, ...]
    trees: tuple[Tree, ...]

    @classmethod
    def from_frame(cls, df: DataFrame) -> Self:
        """Load a model from a DataFrame with one row per tree."""
        table = df.toArrow().sort_by("tree_no")
        arrays = (
            [entry.values.to_numpy() for entry in table[name]] for name in Tree._fields
        )
        return cls(tuple(table["features"][0].as_py()), tuple(map(Tree, *arrays)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per tree."""
        return create_small_dataframe(
            spark,
            [(i, self.features, *tree) for i, tree in enumerate(self.trees)],
            TREE_SCHEMA,
        )

    def total(self) -> Column:
        """Return a column with the sum of each row's leaf values across all trees."""
        scorer = _Scorer(self.trees)

        @pandas_udf("double")
        def sum_leaf_values(batch: pd.DataFrame) -> pd.Series:
            return pd.Series(scorer.totals(_to_feature_matrix(batch)))

        return sum_leaf_values(struct(*self.features))

    def running_totals(self) -> Column:
        """Return an array column with the cumulative sum of each row's leaf values, in tree order."""
        scorer = _Scorer(self.trees)

        @pandas_udf("array<double>")
        def cumsum_leaf_values(batch: pd.DataFrame) -> pd.Series:
            values = [
                np.column_stack(list(scorer.leaf_values(chunk)))
                for chunk in _split_into_chunks(_to_feature_matrix(batch))
            ]
            return pd.Series(list(np.vstack(values).cumsum(axis=1)))

        return cumsum_leaf_values(struct(*self.features))

    def possible_extremes(self, df: DataFrame) -> DataFrame:
        """Return the features of the rows in a standardised ``df`` that could have the minimum or maximum ``total``.

        Nearby rows are grouped into bounding boxes, and the leaves a box overlaps bound its totals. A box is pruned only
        if one row scores below its lower bound and another above its upper bound, so both extremes are always returned.
        """
        trees = self.trees

        @pandas_udf("least double, most double")
        def compute_bounds(low: pd.DataFrame, high: pd.DataFrame) -> pd.DataFrame:
            corners = [_to_feature_matrix(corner).T.copy() for corner in (low, high)]
            return pd.DataFrame(
                sum(tree.value_range(*corners) for tree in trees).T,
                columns=["least", "most"],
            )

        fill_value = lit(-math.inf)
        features_df = df.select(
            *(
                nanvl(coalesce(name, fill_value), fill_value).alias(name)
                for name in self.features
            )
        )
        binned_df = features_df.withColumn(
            "_box", xxhash64(*(floor(col(name) / _BOX_WIDTH) for name in self.features))
        )
        low, high = (
            struct(*(agg_fn(name).alias(name) for name in self.features))
            for agg_fn in (F.min, F.max)
        )
        first_row_cols = (F.first(name).alias(name) for name in self.features)
        boxes = repartition_across_cores(
            binned_df.groupBy("_box").agg(
                low.alias("_low"), high.alias("_high"), *first_row_cols
            ),
            "_box",
        )
        scored_boxes = boxes.select(
            "_box",
            self.total().alias("reached"),
            compute_bounds("_low", "_high").alias("range"),
        )
        box_bounds = materialize(scored_boxes.select("_box", "reached", "range.*"))
        min_total, max_total = box_bounds.agg(
            F.min("reached"), F.max("reached")
        ).first()
        candidate_boxes = box_bounds.where(
            (col("least") <= min_total) | (col("most") >= max_total)
        ).select("_box")
        return join_materialized(binned_df, candidate_boxes, ["_box"], "inner").drop(
            "_box"
        )


class _Scorer:
    """Scores one task's batches, caching totals per *cell*: a region of feature space that no threshold divides."""

    def __init__(self, trees: tuple[Tree, ...]) -> None:
        self._trees = trees
        self._known_cells = np.array([np.iinfo(np.int64).max])
        self._known_totals = np.array([np.nan])

    def totals(self, samples: np.ndarray) -> np.ndarray:
        """Return the sum of each row's leaf values across all trees."""
        if (
            math.prod(len(thresholds) + 1 for thresholds in self._cuts.values())
            > np.iinfo(np.int64).max
        ):
            return self._summed(samples)
        cell_ids = np.zeros(len(samples), np.int64)
        for axis, thresholds in self._cuts.items():
            cell_ids = cell_ids * (len(thresholds) + 1) + thresholds.searchsorted(
                samples[:, axis]
            )
        cell_ids, first_idx, inverse_idx = np.unique(
            cell_ids, return_index=True, return_inverse=True
        )
        cache_idx = self._known_cells.searchsorted(cell_ids)
        totals = self._known_totals[cache_idx]
        is_miss = self._known_cells[cache_idx] != cell_ids
        if is_miss.any():
            totals[is_miss] = self._summed(samples[first_idx[is_miss]])
            if len(self._known_cells) < _CELLS_REMEMBERED:
                self._known_cells = np.insert(
                    self._known_cells, cache_idx[is_miss], cell_ids[is_miss]
                )
                self._known_totals = np.insert(
                    self._known_totals, cache_idx[is_miss], totals[is_miss]
                )
        return totals[inverse_idx]

    def leaf_values(self, samples: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per tree with each row's leaf value."""
        return (
            self._leaf_sets.leaf_values(samples)
            if self._leaf_sets
            else self._walked(samples)
        )

    def _walked(self, samples: np.ndarray) -> Iterator[np.ndarray]:
        for tree, end_nodes, paths in zip(
            self._trees, self._top[1], self._turns(samples)
        ):
            has_deeper_splits = tree.is_split[end_nodes].any()
            yield (
                tree.leaf_values(samples, end_nodes.take(paths))
                if has_deeper_splits
                else tree.value[end_nodes].take(paths)
            )

    def _summed(self, samples: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [sum(self.leaf_values(chunk)) for chunk in _split_into_chunks(samples)]
        )

    def _turns(self, samples: np.ndarray) -> np.ndarray:
        """Encode decision paths through the top levels as one byte per tree and row. A set bit means a right branch."""
        feature_bitsets = [_row_sets_by_threshold(column) for column in samples.T]
        n_words = feature_bitsets[0][1].shape[1]
        paths = np.zeros((len(self._trees), 64 * n_words), np.uint8)
        node_rows = ~np.zeros((len(self._trees), n_words), np.uint64)
        for split_idx, tree_idx, axis, threshold in self._top[0]:
            child_rows = np.empty((len(split_idx), 2, n_words), np.uint64)
            right_rows = np.empty((len(split_idx), n_words), np.uint64)
            node_rows = node_rows[split_idx]
            for feature, (values, bitsets) in enumerate(feature_bitsets):
                right_rows[axis == feature] = bitsets[
                    values.searchsorted(threshold[axis == feature], "right")
                ]
            right_rows &= node_rows
            child_rows[:, 0], child_rows[:, 1] = node_rows ^ right_rows, right_rows
            node_rows = child_rows.reshape(-1, n_words)
            level_bits = np.zeros((len(self._trees), n_words), np.uint64)
            active_trees, tree_offsets = np.unique(tree_idx, return_index=True)
            level_bits[active_trees] = np.bitwise_or.reduceat(right_rows, tree_offsets)
            paths += paths
            paths += np.unpackbits(level_bits.view(np.uint8), axis=1)
        return paths[:, : len(samples)]

    @functools.cached_property
    def _cuts(self) -> dict[int, np.ndarray]:
        """The sorted, distinct thresholds of each feature used in a split."""
        axes = np.concatenate([tree.axis[tree.is_split] for tree in self._trees])
        thresholds = np.concatenate([tree.cut[tree.is_split] for tree in self._trees])
        return {axis: np.unique(thresholds[axes == axis]) for axis in np.unique(axes)}

    @functools.cached_property
    def _leaf_sets(self) -> _LeafBitsets | None:
        """The leaf bitsets, or None if the trees are too large or have no splits."""
        n_words = sum(map(_words_for_leaves, self._trees))
        n_bytes = (
            8 * n_words * sum(len(thresholds) + 1 for thresholds in self._cuts.values())
        )
        is_small = (
            64 * n_words <= _MAX_LEAVES_IN_SETS * len(self._trees)
            and 0 < n_bytes <= _MAX_LEAF_SET_BYTES
        )
        return _LeafBitsets(self._trees, self._cuts) if is_small else None

    @functools.cached_property
    def _top(self) -> tuple[list[tuple[np.ndarray, ...]], list[np.ndarray]]:
        """The splits in each top level, and a per-tree lookup table from encoded decision path to end node.

        Each level holds four arrays: the splits' positions within the level, tree indices, features and thresholds.
        """
        levels = [[] for _ in range(_TOP_LEVELS)]
        end_nodes_by_tree = []
        for tree_idx, tree in enumerate(self._trees):
            nodes = end_nodes = np.zeros(1, np.int64)
            children, is_split = tree.children.reshape(-1, 2), tree.is_split
            for level in levels:
                splits = nodes[is_split[nodes]]
                level.append(
                    (
                        is_split[nodes],
                        np.full(len(splits), tree_idx),
                        tree.axis[splits],
                        tree.cut[splits],
                    )
                )
                nodes = children[splits].ravel()
                end_nodes = children[end_nodes].ravel()
            end_nodes_by_tree.append(end_nodes)
        merged_levels = (map(np.concatenate, zip(*level)) for level in levels)
        return [
            (np.flatnonzero(is_split), *splits) for is_split, *splits in merged_levels
        ], end_nodes_by_tree


class _LeafBitsets:
    """Bitsets of the reachable leaves for each feature and each interval between its split thresholds.

    A row's leaves are the intersection of the bitsets for all its features, as in QuickScorer (Lucchese et al., 2015).
    """

    def __init__(
        self, trees: tuple[Tree, ...], thresholds_by_feature: dict[int, np.ndarray]
    ) -> None:
        self._cuts = thresholds_by_feature
        self._first_words = np.cumsum([0, *map(_words_for_leaves, trees)]).tolist()
        n_words = self._first_words[-1]
        roots = np.cumsum([0, *(len(tree.value) for tree in trees[:-1])])
        reindexed_trees = (
            tree._replace(children=tree.children + root)
            for tree, root in zip(trees, roots)
        )
        nodes = Tree(*map(np.concatenate, zip(*reindexed_trees)))
        leaves = np.flatnonzero(~nodes.is_split)
        tree_idx = roots.searchsorted(leaves, "right") - 1
        leaf_idx = np.arange(len(leaves)) - tree_idx.searchsorted(tree_idx)
        word = np.take(self._first_words, tree_idx) + leaf_idx // 64
        bit = leaf_idx % 64

        # The last value for each word is a zero sentinel, used when a row's leaf is in another word of the same tree.
        self._values = np.zeros((n_words, 65))
        self._sets = {}
        self._values[word, bit] = nodes.value[leaves]
        for axis, thresholds in thresholds_by_feature.items():
            bit_flips = np.zeros((len(thresholds) + 2, n_words), np.uint64)
            for bound in _node_interval_bounds(nodes, roots, axis, thresholds):
                np.bitwise_xor.at(
                    bit_flips,
                    (bound[leaves], word),
                    np.uint64(1) << bit.astype(np.uint64),
                )
            self._sets[axis] = np.bitwise_xor.accumulate(bit_flips, out=bit_flips)

    def leaf_values(self, samples: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per tree with each row's leaf value."""
        intervals = {
            axis: thresholds.searchsorted(samples[:, axis])
            for axis, thresholds in self._cuts.items()
        }
        bit_idx = np.empty((len(self._values), len(samples)), np.uint8)
        for start in range(0, len(samples), _SETS_AT_ONCE):
            chunk = slice(start, start + _SETS_AT_ONCE)
            leaf_masks = (
                bitsets.take(intervals[axis][chunk], axis=0)
                for axis, bitsets in self._sets.items()
            )
            bit_idx[:, chunk] = np.bitwise_count(
                functools.reduce(operator.iand, leaf_masks) - np.uint64(1)
            ).T
        for first, end in itertools.pairwise(self._first_words):
            yield functools.reduce(
                operator.iadd,
                (self._values[word].take(bit_idx[word]) for word in range(first, end)),
            )


def _words_for_leaves(tree: Tree) -> int:
    return math.ceil(np.count_nonzero(~tree.is_split) / 64)


def _node_interval_bounds(
    nodes: Tree, roots: np.ndarray, axis: int, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each node, the half-open range of intervals between a feature's ``thresholds`` that can reach it."""
    start = np.zeros(len(nodes.value), np.int64)
    end = np.full(len(nodes.value), len(thresholds) + 1)
    level, is_split = roots, nodes.is_split
    while len(level := level[is_split[level]]):
        left, right = nodes.children.reshape(-1, 2)[level].T
        splits_on_axis = nodes.axis[level] == axis
        boundary = (thresholds.searchsorted(nodes.cut[level]) + 1).clip(
            start[level], end[level]
        )
        start[left], end[left] = start[level], np.where(
            splits_on_axis, boundary, end[level]
        )
        start[right], end[right] = (
            np.where(splits_on_axis, boundary, start[level]),
            end[level],
        )
        level = np.append(left, right)
    return start, end


def _row_sets_by_threshold(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's sorted distinct values and a bitset of the rows at or above each, plus a final empty bitset."""
    (values, rank), row_idx = np.unique(column, return_inverse=True), np.arange(
        len(column)
    )
    bitsets = np.zeros((len(values) + 1, len(column) // 64 + 1), np.uint64)
    np.add.at(
        bitsets.view(np.uint8).ravel(),
        rank * bitsets.strides[0] + row_idx // 8,
        (128 >> row_idx % 8).astype(np.uint8),
    )
    return values, np.bitwise_or.accumulate(bitsets[::-1])[::-1]


def _to_feature_matrix(batch: pd.DataFrame) -> np.ndarray:
    """Convert a batch to a C-ordered matrix. Missing values become -inf, so they always take the left branch."""
    return np.fmax(np.ascontiguousarray(batch, float), -np.inf)


def _split_into_chunks(samples: np.ndarray) -> list[np.ndarray]:
    return np.array_split(samples, len(samples) // _ROWS_AT_ONCE + 1)
