import math

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from ledgersift.operators import boosting, classifiers
from ledgersift.operators.classifiers import BinnedRows, BoostedTrees, BoostingSettings
from ledgersift.plans import training
from ledgersift.sources.results import ResultFolder
from ledgersift.sources.tables import table_path


def test_histogram_boosting_matches_mllib_without_sampling(spark, monkeypatch):
    rng = np.random.default_rng(20)
    features = pd.DataFrame(
        rng.integers(12, size=(20_000, 3)), columns=["x", "y", "z"], dtype=float
    )
    is_anomaly = (
        rng.random(len(features))
        < 0.05 + features.x * features.y / 300 + features.z / 80
    )
    train_df = spark.createDataFrame(
        features.assign(is_anomaly=is_anomaly.astype("int32"))
    )
    settings = BoostingSettings(trees=5, max_depth=5, row_share=1.0, feature_share=1.0)
    expected = BoostedTrees.fit(train_df, list(features), settings)

    monkeypatch.setattr(classifiers, "MAX_ROW_TREE_PAIRS", 0)
    monkeypatch.setattr(boosting, "CELLS_PER_BLOCK", 1200)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    actual = BoostedTrees.fit(train_df, list(features), settings)
    assert [len(tree.value) for tree in actual.trees] == [
        len(tree.value) for tree in expected.trees
    ]
    assert (
        train_df.agg(F.max(F.abs(actual.score() - expected.score()))).first()[0] < 1e-12
    )


def test_histogram_boosting_samples_individual_rows_without_expanding_bins(
    spark, monkeypatch
):
    train_df = spark.range(10_000).selectExpr(
        "double(id % 2) AS x", "int(id % 10 IN (0, 1, 3, 5, 7)) AS is_anomaly"
    )
    monkeypatch.setattr(classifiers, "MAX_ROW_TREE_PAIRS", 19_999)
    monkeypatch.delattr(BinnedRows, "weighted")
    model, repartitioned_model = (
        BoostedTrees.fit(
            train_df.repartition(n_partitions), ["x"], BoostingSettings(trees=2)
        )
        for n_partitions in (1, 7)
    )
    assert (
        model.to_frame(spark).collect() == repartitioned_model.to_frame(spark).collect()
    )
    _, left_value, right_value = model.trees[0].value
    assert (left_value, right_value) == pytest.approx(
        (-0.6, 0.6), abs=0.03
    ) and not math.isclose(right_value, 0.6)


def test_merges_block_histograms_per_task_without_changing_trees(spark, monkeypatch):
    train_df = spark.range(6000).selectExpr(
        "double(id % 31) AS x", "double(id % 37) AS y", "int(id % 7 = 0) AS is_anomaly"
    )
    histograms = []
    original_sums_of_nodes = boosting._sums_of_nodes
    monkeypatch.setattr(
        boosting,
        "_sums_of_nodes",
        lambda *args: histograms.append(args[2]) or original_sums_of_nodes(*args),
    )
    monkeypatch.setattr(classifiers, "MAX_ROW_TREE_PAIRS", 0)
    monkeypatch.setattr(boosting, "CELLS_PER_BLOCK", 200)

    def fit(cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        return (
            BoostedTrees.fit(
                train_df, ["x", "y"], BoostingSettings(trees=2, max_depth=3)
            )
            .to_frame(spark)
            .collect()
        )

    assert fit(cores=1) == fit(cores=3)
    assert len(histograms[0][0, 0][0]) == 31


def test_margins_are_independent_of_checkpoint_interval(spark, monkeypatch):
    train_df = spark.range(2000).selectExpr(
        "double(id % 31) AS x", "int(id % 31 > id % 47) AS is_anomaly"
    )
    checkpointed_rdds = []
    original_checkpoint = RDD.checkpoint
    settings = BoostingSettings(trees=10, max_depth=2)
    monkeypatch.setattr(
        RDD,
        "checkpoint",
        lambda rdd: checkpointed_rdds.append(rdd) or original_checkpoint(rdd),
    )
    monkeypatch.setattr(classifiers, "MAX_ROW_TREE_PAIRS", 0)
    model = BoostedTrees.fit(train_df, ["x"], settings)
    assert len(checkpointed_rdds) == 1
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 3)
    assert (
        model.to_frame(spark).collect()
        == BoostedTrees.fit(train_df, ["x"], settings).to_frame(spark).collect()
    )


def test_boosting_job_uses_all_training_rows_of_large_ledger(
    spark, tmp_path, monkeypatch
):
    # Generate synthetic transactions.
    ledger_df = spark.range(1_300_000).selectExpr(
        *(
            "id AS txn_id",
            "TIMESTAMP_NTZ '2024-01-01' AS ts",
            "1L AS merchant_id",
            "double(id % 100) AS amount",
        ),
        *(
            "12 AS hour",
            "1 AS num_items",
            "1 AS day_of_week",
            "0 AS country_risk",
            "1 AS sessions_today",
        ),
        *("int(id % 100 = 99) AS is_anomaly", "'' AS memo"),
    )
    ledger_df.write.parquet(table_path(tmp_path, "txn_history"))
    training_inputs = []
    monkeypatch.setattr(
        classifiers,
        "boost",
        lambda *args: training_inputs.append(args[1]) or boosting.boost(*args[:2], 1),
    )
    training.gradient_boosting(spark, str(tmp_path), tmp_path / "results")
    expected = {0: 1_029_600, 1: 10_400}
    report_df = ResultFolder(spark, tmp_path / "results").read("training_classes")
    assert (
        dict(training_inputs[0].groupBy("is_anomaly").sum("count").collect())
        == expected
    )
    assert dict(report_df.select("is_anomaly", "n_rows").collect()) == expected
