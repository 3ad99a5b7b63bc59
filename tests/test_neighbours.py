import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgersift.functions.features import FEATURES
from ledgersift.operators import neighbours
from ledgersift.operators.neighbours import APPROXIMATE_REACH, nearest_neighbours
from ledgersift.plans import preparation
from ledgersift.plans.preparation_sql import STANDARD_SCALE
from ledgersift.sources.tables import read_labelled_transactions
from ledgersift.workspace import create_small_dataframe
from tests.support import query, to_pandas


def brute_force_knn(points: pd.DataFrame, k: int = 5) -> pd.DataFrame:
    """Return each row's ``k`` nearest neighbours by comparing all pairs. ``points`` must be indexed by ID."""
    ids = points.index.to_numpy()
    values = points.to_numpy()
    rows = []
    for query_id, point in zip(ids, values):
        distances = np.sqrt(((values - point) ** 2).sum(axis=1))
        nearest = [
            idx
            for idx in np.lexsort((ids, distances.round(9)))[: k + 1]
            if ids[idx] != query_id
        ][:k]
        rows += [
            (query_id, rank, ids[idx], distances[idx])
            for rank, idx in enumerate(nearest, 1)
        ]
    return pd.DataFrame(
        sorted(rows), columns=["txn_id", "neighbour_no", "neighbour_id", "distance"]
    )


def make_point_clouds() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(6)
    return {
        "seven dimensions": rng.normal(size=(1500, 7)),
        "lattice with ties": rng.integers(0, 9, (1500, 3)) / 3,
        "a third identical": np.r_[
            np.zeros((500, 2)), rng.normal(size=(1000, 2)), [[1e6, -1e6]]
        ],
        "fewer than k others": rng.normal(size=(3, 2)),
    }


def search(spark, values, **options):
    points = pd.DataFrame(
        values, np.random.default_rng(0).permutation(len(values)) * 3 - 9
    ).add_prefix("f")
    df = spark.createDataFrame(points.rename_axis("txn_id").reset_index())
    return (
        to_pandas(
            nearest_neighbours(df, list(points), **options), "txn_id", "neighbour_no"
        ),
        points,
    )


@pytest.mark.parametrize("cloud", make_point_clouds())
@pytest.mark.parametrize("sites_per_cell", [2, 100])
def test_search_across_many_cells_is_exact(spark, monkeypatch, cloud, sites_per_cell):
    monkeypatch.setattr(neighbours, "SITES_PER_CELL", sites_per_cell)
    actual, points = search(spark, make_point_clouds()[cloud])
    pd.testing.assert_frame_equal(
        actual, brute_force_knn(points), check_dtype=False, rtol=1e-12
    )


@pytest.mark.parametrize("cloud", ["lattice with ties", "a third identical"])
def test_search_is_exact_when_cell_limit_is_reached(spark, monkeypatch, cloud):
    monkeypatch.setattr(neighbours, "SITES_PER_CELL", 16)
    monkeypatch.setattr(neighbours, "_MAX_CELLS", 2)
    actual, points = search(spark, make_point_clouds()[cloud])
    pd.testing.assert_frame_equal(
        actual, brute_force_knn(points), check_dtype=False, rtol=1e-12
    )


def test_large_cell_prunes_most_candidate_pairs():
    points = np.random.default_rng(7).normal(size=(60_000, 3))
    groups = list(neighbours._prune_targets(points, points, 6))
    assert sorted(
        np.concatenate([query_indices for query_indices, _ in groups])
    ) == list(range(len(points)))
    assert (
        sum(
            len(query_indices) * len(candidates) for query_indices, candidates in groups
        )
        < 0.1 * len(points) ** 2
    )


@pytest.mark.parametrize("cloud", ["seven dimensions", "lattice with ties"])
def test_approximate_search_returns_k_neighbours_with_90_percent_recall(
    spark, monkeypatch, cloud
):
    monkeypatch.setattr(neighbours, "SITES_PER_CELL", 50)
    actual, points = search(spark, make_point_clouds()[cloud], reach=APPROXIMATE_REACH)
    exact = brute_force_knn(points)
    assert (
        list(actual.txn_id) == list(exact.txn_id)
        and not actual.duplicated(["txn_id", "neighbour_id"]).any()
    )
    diffs = (
        points.loc[actual.txn_id].to_numpy()
        - points.loc[actual.neighbour_id].to_numpy()
    )
    np.testing.assert_allclose(actual.distance, np.linalg.norm(diffs, axis=1))
    assert (
        actual.distance <= exact.groupby("txn_id").distance.transform("max") + 1e-9
    ).mean() >= 0.9


@pytest.mark.parametrize("rows", [[], [(1, 0.5)]])
def test_search_excludes_self_matches(spark, rows):
    assert nearest_neighbours(
        create_small_dataframe(spark, rows, "txn_id bigint, x double"), ["x"]
    ).isEmpty()


def load_scaled_training_rows(data_dir):
    sql = f"SELECT s.*, is_anomaly FROM ({STANDARD_SCALE}) AS s JOIN txn_history USING (txn_id) WHERE source = 'train'"
    return query(data_dir, sql).to_pandas().set_index("txn_id").sort_index()


@pytest.mark.parametrize(
    "job", [preparation.anomaly_neighbours, preparation.approx_anomaly_neighbours]
)
def test_anomaly_neighbours_match_brute_force_on_edge_case_data(
    spark, awkward_dir, job
):
    anomalies = load_scaled_training_rows(awkward_dir).query("is_anomaly == 1")[
        list(FEATURES)
    ]
    actual = to_pandas(job(spark, awkward_dir), "txn_id", "neighbour_no")
    pd.testing.assert_frame_equal(
        actual, brute_force_knn(anomalies), check_dtype=False, rtol=1e-9
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_smote_balances_classes_by_interpolating_neighbouring_anomalies(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    features = list(FEATURES)
    train = load_scaled_training_rows(data_dir)
    resampled = to_pandas(preparation.smote(spark, data_dir), "row_id").set_index(
        "row_id"
    )
    original = resampled[resampled.is_synthetic == 0]
    synthetic = resampled[resampled.is_synthetic == 1]

    np.testing.assert_allclose(
        original[[*features, "is_anomaly"]], train[[*features, "is_anomaly"]], atol=1e-9
    )
    assert original[["base_id", "neighbour_id", "gap"]].isna().all(axis=None)
    assert resampled.is_anomaly.mean() == 0.5 and synthetic.is_anomaly.eq(1).all()
    first_id = (
        read_labelled_transactions(spark, data_dir).agg(F.max("txn_id")).first()[0] + 1
    )
    assert list(synthetic.index) == list(range(first_id, first_id + len(synthetic)))

    knn = brute_force_knn(train[train.is_anomaly == 1][features])
    assert set(zip(synthetic.base_id, synthetic.neighbour_id)) <= set(
        zip(knn.txn_id, knn.neighbour_id)
    )
    start, end = (
        train.loc[synthetic[id_col], features].to_numpy()
        for id_col in ("base_id", "neighbour_id")
    )
    np.testing.assert_allclose(
        synthetic[features],
        start + synthetic[["gap"]].to_numpy() * (end - start),
        atol=1e-9,
    )
    assert synthetic.gap.between(
        0, 1, "left"
    ).all() and synthetic.gap.mean() == pytest.approx(0.5, abs=0.04)
    base_counts = synthetic.base_id.value_counts().reindex(
        knn.txn_id.unique(), fill_value=0
    )
    assert base_counts.var() / base_counts.mean() < 1.6
