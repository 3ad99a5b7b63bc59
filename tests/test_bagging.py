import functools

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from ledgersift.operators import bagging, classifiers
from ledgersift.operators.classifiers import BinnedRows, ForestSettings, RandomForest

COLUMNS = ["x", "y", "z"]


@pytest.fixture
def rows(spark):
    rng = np.random.default_rng(15)
    features = pd.DataFrame(
        rng.integers(12, size=(20_000, 3)), columns=COLUMNS, dtype=float
    )
    is_anomaly = (
        rng.random(len(features))
        < 0.05 + features.x * features.y / 300 + features.z / 80
    )
    return spark.createDataFrame(features.assign(is_anomaly=is_anomaly.astype("int32")))


def force_histogram_training(monkeypatch):
    """Force small tables onto the large-input code path, with multiple blocks and multiple levels of large nodes."""
    monkeypatch.setattr(classifiers, "MAX_ROW_TREE_PAIRS", 0)
    monkeypatch.setattr(bagging, "CELLS_PER_BLOCK", 1200)
    monkeypatch.setattr(bagging, "CELLS_PER_BRANCH", 1600)


def test_histogram_forest_matches_mllib_without_sampling(rows, monkeypatch):
    settings = ForestSettings(
        trees=2, max_depth=6, features_per_split=3, min_rows_per_child=40
    )
    no_bootstrap_classifier = functools.partial(RandomForestClassifier, bootstrap=False)
    monkeypatch.setattr(classifiers, "RandomForestClassifier", no_bootstrap_classifier)
    monkeypatch.setattr(bagging, "_times_drawn", lambda count, _: count)
    expected = RandomForest.fit(rows, COLUMNS, settings)
    force_histogram_training(monkeypatch)
    actual = RandomForest.fit(rows, COLUMNS, settings)
    assert len(actual.trees[0].value) == len(expected.trees[0].value) > 30
    assert actual.importances == pytest.approx(expected.importances, abs=1e-9)
    assert rows.agg(F.max(F.abs(actual.score() - expected.score()))).first()[0] < 1e-12


def test_histogram_forest_is_deterministic_regardless_of_partitioning(
    spark, rows, monkeypatch
):
    force_histogram_training(monkeypatch)
    forest, repartitioned_forest = (
        RandomForest.fit(
            rows.repartition(n_partitions), COLUMNS, ForestSettings(trees=3)
        )
        for n_partitions in (1, 7)
    )
    assert (
        forest.to_frame(spark).collect()
        == repartitioned_forest.to_frame(spark).collect()
    )
    assert len({tree.value[0] for tree in forest.trees}) == 3


def test_bootstrap_samples_duplicate_rows_independently():
    params = bagging.TreeParams(["x"], 2, 1, 1, 1, (1.0, 1.0), seed=1)
    sample_counts = params.bootstrap(
        0, 0, np.zeros(20_000), np.full(20_000, 300), np.zeros((20_000, 1))
    ).rows
    assert (sample_counts.mean(), sample_counts.var()) == pytest.approx(
        (300, 300), rel=0.04
    )


def test_large_forest_trains_without_expanding_binned_rows(spark, monkeypatch):
    monkeypatch.delattr(BinnedRows, "weighted")
    train_df = spark.range(800_000).selectExpr(
        "double(id % 10) AS x", "int(id % 10 = 9) AS is_anomaly"
    )
    forest = RandomForest.fit(train_df, ["x"])
    assert len(forest.trees) == 200 and forest.importances == (1.0,)
    assert dict(train_df.distinct().select("x", forest.score()).collect()) == {
        x: x == 9 for x in range(10)
    }
