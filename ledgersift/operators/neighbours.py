"""K-nearest-neighbour search within one table, using a spatial join instead of an all-pairs comparison.

1. Rows with identical features are deduplicated into one *query point*. Only the smallest few ids among them can be
   neighbours, so the search cost does not depend on the number of duplicates.
2. A k-d tree, fitted on a sample with median splits, partitions the space into cells of similar size. The number of
   cells is capped, so a task that receives an oversized cell splits it further.
3. Each query point is searched in its own cell, which gives an upper bound on the distance to its k-th neighbour.
4. Other cells are searched only if they lie within that bound, and the results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    pandas_udf,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from ledgersift.functions.draws import SeededRandom
from ledgersift.functions.features import FEATURES
from ledgersift.operators.joins import skew_safe_join
from ledgersift.workspace import materialize, repartition_and_group

NEIGHBOURS = 5

# This reach gives well over 90% recall with a fraction of the cross-cell searches.
APPROXIMATE_REACH = 0.5

SITES_PER_CELL = 512
_SAMPLED_PER_CELL = 16
_MAX_CELLS = 2**17
_DISTANCES_AT_ONCE = 2**18

# A cell with at least _CROWDED times its target row count is split into subcells of up to
# _PART_ROWS_PER_NEIGHBOUR rows per requested neighbour.
_CROWDED = 8
_PART_ROWS_PER_NEIGHBOUR = 24

# Distances are compared at this many decimal places; ties are broken by ascending id.
_DECIMALS = 9

# Pads the search radius to include rows that are slightly farther away but tie after rounding.
_TIE_MARGIN = 2 * 10.0**-_DECIMALS


class CellTree(NamedTuple):
    """A k-d tree stored as a complete binary tree. Node ``i`` has children ``2i`` and ``2i + 1``; leaves are cells."""

    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> CellTree:
        """Build ``depth`` levels of median splits, choosing each split feature by its spread and split balance."""
        axis = np.zeros(2**depth, np.intp)
        thresholds = np.full(2**depth, np.inf)
        stack = [(1, sample)]
        while stack:
            node, points = stack.pop()
            if node >= len(thresholds) or len(points) < 2:
                continue
            sorted_values = np.sort(points, axis=0)
            n_below = np.arange(1, len(points))[:, None]
            balance = np.minimum(n_below, len(points) - n_below) * (
                sorted_values[1:] > sorted_values[:-1]
            )
            feature = axis[node] = np.argmax(
                balance.max(axis=0) ** 2 * points.std(axis=0)
            )
            split_idx = balance[:, feature].argmax()
            thresholds[node] = sorted_values[split_idx : split_idx + 2, feature].mean()
            is_above = points[:, feature] > thresholds[node]
            stack += [(2 * node, points[~is_above]), (2 * node + 1, points[is_above])]
        return cls(axis, thresholds)

    def cells_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and cells within each point's radius, with own cells first."""
        point_idx = np.arange(len(points))
        node = np.ones(len(points), np.intp)
        cell_offsets = np.zeros_like(points)
        for _ in range(len(self.cut).bit_length() - 1):
            offset = points[point_idx, self.axis[node]] - self.cut[node]
            far_offsets = cell_offsets.copy()
            far_offsets[np.arange(len(node)), self.axis[node]] = offset
            crosses = np.linalg.norm(far_offsets, axis=1) < radii[point_idx]
            near_child = 2 * node + (offset > 0)
            point_idx = np.r_[point_idx, point_idx[crosses]]
            node = np.r_[near_child, near_child[crosses] ^ 1]
            cell_offsets = np.vstack([cell_offsets, far_offsets[crosses]])
        return point_idx, node

    def cells_of(self, points: np.ndarray) -> pd.Series:
        """Return the cell that contains each point."""
        return pd.Series(self.cells_within(points, np.zeros(len(points)))[1])

    def members(self, points: np.ndarray) -> dict[int, np.ndarray]:
        """Map each non-empty cell to the indices of its points."""
        cells = self.cells_of(points)
        return cells.groupby(cells).indices


def nearest_neighbours(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    k: int = NEIGHBOURS,
    key: str = "txn_id",
    reach: float = 1.0,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per row, excluding itself: ``(key, neighbour_no, neighbour_id, distance)``.

    Distance is Euclidean over ``features``, which must be non-null, and ``key`` must be a unique integer. The search is
    exact at the default ``reach``. A smaller value skips cells beyond that fraction of the search radius; every row
    still gets ``k`` neighbours, each at most ``1 / reach`` times as far as the true one (Arya et al., 1998).
    """
    features = list(features)
    points_df = materialize(
        df.select(
            col(key).alias("_id"), *(col(name).cast("double") for name in features)
        )
    )
    duplicate_rank = row_number().over(Window.partitionBy(*features).orderBy("_id"))
    candidates_df = materialize(
        points_df.withColumn("_copy", duplicate_rank).where(col("_copy") <= k + 1)
    )
    queries_df = candidates_df.where(col("_copy") == 1).drop("_copy")

    # Fetch k + 1 neighbours because the results can include the row itself.
    nearest_df = _search_neighbours(candidates_df, queries_df, features, k + 1, reach)
    neighbours = F.slice(
        F.filter("_nearest", lambda entry: entry["id"] != col("_id")), 1, k
    )
    return (
        skew_safe_join(
            points_df, queries_df.join(nearest_df, "_id").drop("_id"), features, "inner"
        )
        .select("_id", posexplode(neighbours).alias("_place", "_entry"))
        .select(
            col("_id").alias(key),
            (col("_place") + 1).alias("neighbour_no"),
            col("_entry.id").alias("neighbour_id"),
            "_entry.distance",
        )
    )


def _search_neighbours(
    candidates_df: DataFrame,
    queries_df: DataFrame,
    features: list[str],
    size: int,
    reach: float,
) -> DataFrame:
    """Return ``(_id, _nearest)`` for each query point, with its ``size`` nearest candidates sorted by distance."""
    tree = _fit_cell_tree(queries_df, features)

    @pandas_udf("long")
    def assign_cell(points: pd.DataFrame) -> pd.Series:
        return tree.cells_of(points.to_numpy())

    def replicate_to_nearby_cells(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            point_idx, cells = tree.cells_within(
                batch[features].to_numpy(), batch.pop("_radius").to_numpy()
            )
            yield batch.iloc[point_idx[len(batch) :]].assign(_cell=cells[len(batch) :])

    indexed_df = materialize(
        candidates_df.withColumn("_cell", assign_cell(struct(*features)))
    )
    distinct_df = indexed_df.where(col("_copy") == 1).drop("_copy")
    same_cell_df = materialize(
        _nearest_in_cells(distinct_df, indexed_df, features, size)
    )

    radius = coalesce(reach * get("distance", size - 1) + _TIE_MARGIN, lit(math.inf))
    bounded_df = distinct_df.join(
        same_cell_df.select("_id", radius.alias("_radius")), "_id"
    )
    cross_cell_df = _nearest_in_cells(
        bounded_df.mapInPandas(replicate_to_nearby_cells, distinct_df.schema),
        indexed_df,
        features,
        size,
    )

    matches_df = same_cell_df.unionByName(cross_cell_df).select(
        "_id", inline(arrays_zip("id", "distance", "rank"))
    )
    row_num = row_number().over(Window.partitionBy("_id").orderBy("rank", "id"))
    return (
        matches_df.withColumn("_place", row_num)
        .where(col("_place") <= size)
        .groupBy("_id")
        .agg(_collect_sorted_neighbours())
    )


def _collect_sorted_neighbours() -> Column:
    return sort_array(collect_list(struct("_place", "id", "distance"))).alias(
        "_nearest"
    )


def _fit_cell_tree(queries_df: DataFrame, features: list[str]) -> CellTree:
    """Fit a ``CellTree`` on a sample of the query points. Both the sample size and the tree size are bounded."""
    n_queries = max(queries_df.count(), 1)
    depth = (min(math.ceil(n_queries / SITES_PER_CELL), _MAX_CELLS) - 1).bit_length()
    sample_df = queries_df.where(
        SeededRandom(key="_id").uniform("cells")
        < _SAMPLED_PER_CELL * 2**depth / n_queries
    )
    return CellTree.fit(
        sample_df.select(*features).toArrow().to_pandas().to_numpy(float), depth
    )


def _nearest_in_cells(
    queries_df: DataFrame, candidates_df: DataFrame, features: list[str], size: int
) -> DataFrame:
    """Return ``id``, ``distance`` and ``rank`` arrays of the nearest candidates per query point and ``_cell``."""

    def search_cell(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        query_pdf = cell_pdf[cell_pdf["_asks"]]
        target_pdf = cell_pdf[~cell_pdf["_asks"]].sort_values("_id")
        queries = query_pdf[features].to_numpy()
        targets = target_pdf[features].to_numpy()
        ids = target_pdf["_id"].to_numpy()
        results = {"_id": [], "id": [], "distance": [], "rank": []}
        for query_idx, target_idx in _prune_targets(queries, targets, size):
            results["_id"].extend(query_pdf["_id"].iloc[query_idx])
            for block in np.array_split(
                queries[query_idx],
                1 + len(query_idx) * len(target_idx) // _DISTANCES_AT_ONCE,
            ):
                distance = _pairwise_distances(block, targets[target_idx])
                rounded_distance = distance.round(_DECIMALS)
                nearest_idx = np.argsort(rounded_distance, axis=1, kind="stable")[
                    :, :size
                ]
                results["id"].extend(ids[target_idx[nearest_idx]])
                results["distance"].extend(
                    np.take_along_axis(distance, nearest_idx, axis=1)
                )
                results["rank"].extend(
                    np.take_along_axis(rounded_distance, nearest_idx, axis=1)
                )
        return pd.DataFrame(results) if len(query_pdf) else pd.DataFrame()

    columns = ["_cell", "_id", *features]
    combined_df = queries_df.select(*columns, lit(True).alias("_asks")).union(
        candidates_df.select(*columns, lit(False))
    )
    schema = "_id bigint, id array<bigint>, distance array<double>, rank array<double>"
    return repartition_and_group(combined_df, "_cell").applyInPandas(
        search_cell, schema
    )


def _prune_targets(
    queries: np.ndarray, targets: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query indices, each with the sorted indices of all targets that could be nearest neighbours."""
    if len(targets) < _CROWDED * SITES_PER_CELL:
        yield np.arange(len(queries)), np.arange(len(targets))
        return
    tree = CellTree.fit(
        targets, (len(targets) // (_PART_ROWS_PER_NEIGHBOUR * size)).bit_length()
    )
    cell_members = tree.members(targets)
    for cell, query_idx in tree.members(queries).items():
        for batch_idx in np.array_split(
            query_idx, math.ceil(len(query_idx) / SITES_PER_CELL)
        ):
            radii = np.full(len(batch_idx), np.inf)
            if len(cell_members.get(cell, ())) >= size:
                radii = np.partition(
                    _pairwise_distances(
                        queries[batch_idx], targets[cell_members[cell]]
                    ),
                    size - 1,
                )[:, size - 1]
            nearby_cells = np.unique(
                tree.cells_within(queries[batch_idx], radii + _TIE_MARGIN)[1]
            )
            yield batch_idx, np.sort(
                np.concatenate(
                    [cell_members[c] for c in nearby_cells if c in cell_members]
                )
            )


def _pairwise_distances(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((x[:, None] - y) ** 2 for x, y in zip(queries.T, targets.T)))
