import numpy as np
import pandas as pd
import pytest

from ledgersift.operators import trees
from ledgersift.operators.trees import Tree


def make_random_tree(rng, max_depth, n_features, decimals):
    depths, nodes = [0], []
    while len(nodes) < len(depths):
        depth = depths[len(nodes)]
        is_split = depth < max_depth and (depth < 3 or rng.random() < 0.75)
        children = [len(depths), len(depths) + 1] if is_split else [len(nodes)] * 2
        nodes.append(
            (
                rng.integers(n_features),
                round(rng.normal(), decimals),
                children,
                rng.random(),
            )
        )
        depths += [depth + 1] * 2 * is_split
    return Tree(*map(np.ravel, zip(*nodes)))


def walk(tree, point):
    node = 0
    while tree.children[2 * node] != node:
        node = tree.children[2 * node + (point[tree.axis[node]] > tree.cut[node])]
    return tree.value[node]


@pytest.mark.parametrize("depths", [(0,), (0, 1, 6), (8, 0, 9, 16, 3, 16)])
@pytest.mark.parametrize(("n_features", "decimals"), [(2, 1), (12, 6)])
def test_totals_match_row_by_row_tree_traversal(
    monkeypatch, depths, n_features, decimals
):
    monkeypatch.setattr(trees, "_ROWS_AT_ONCE", 200)
    monkeypatch.setattr(trees, "_CELLS_REMEMBERED", 50)
    rng = np.random.default_rng(16)
    model = tuple(
        make_random_tree(rng, depth, n_features, decimals) for depth in depths
    )
    points = rng.normal(size=(900, n_features)).round(decimals)
    points[::50, 0], points[1::50, 1], points[2::50, 0] = np.nan, np.inf, -np.inf
    scorer = trees._Scorer(model)
    batch_totals = [
        scorer.totals(trees._to_feature_matrix(pd.DataFrame(batch)))
        for batch in np.split(points, [1, 65, 500])
    ]
    assert list(np.concatenate(batch_totals)) == [
        sum(walk(tree, point) for tree in model) for point in points
    ]


def test_rows_in_same_threshold_bins_are_evaluated_once(monkeypatch):
    rng = np.random.default_rng(17)
    evaluated_points = []
    scorer = trees._Scorer((make_random_tree(rng, 12, 2, 0),))
    original_leaf_values = trees._Scorer.leaf_values
    monkeypatch.setattr(
        scorer,
        "leaf_values",
        lambda points: evaluated_points.extend(points)
        or original_leaf_values(scorer, points),
    )
    for _ in range(5):
        scorer.totals(rng.uniform(-1, 1, (1000, 2)))
    assert len(evaluated_points) == 4


def test_small_trees_are_evaluated_without_traversal(monkeypatch):
    rng = np.random.default_rng(18)
    model = tuple(make_random_tree(rng, depth, 5, 1) for depth in (6, 0, 11, 1, 12, 8))
    assert max(np.count_nonzero(~tree.is_split) for tree in model) > 128
    monkeypatch.delattr(trees._Scorer, "_turns")
    points = rng.normal(size=(700, 5)).round(1)
    assert list(trees._Scorer(model).totals(points)) == [
        sum(walk(tree, point) for tree in model) for point in points
    ]
