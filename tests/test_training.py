import dataclasses
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr

from ledgersift.functions.features import FEATURES
from ledgersift.operators import classifiers, ranking
from ledgersift.operators.classifiers import (
    BinnedRows,
    BoostedTrees,
    BoostingSettings,
    ForestSettings,
    RandomForest,
)
from ledgersift.operators.ensemble import MODELS, SCORES, Ensemble
from ledgersift.operators.sampling import TrainingSample, count_by_class, time_split
from ledgersift.operators.scaling import Scaler, select_trainable_rows
from ledgersift.plans import training
from ledgersift.sources.results import ResultFolder
from ledgersift.sources.tables import read_live_transactions, read_labelled_transactions
from ledgersift.workspace import create_small_dataframe
from tests.support import (
    SMALL_ENSEMBLE_SETTINGS,
    assert_same_rows,
    auroc,
    average_precision,
    to_pandas,
)


def assert_ensemble_scores(pdf):
    assert pdf[list(MODELS)].stack().between(0, 1).all() and pdf[
        list(SCORES)
    ].notna().all(axis=None)
    np.testing.assert_allclose(pdf.ensemble, pdf[list(MODELS)] @ [0.20, 0.35, 0.45])
    assert list(pdf.flag) == list(pdf.ensemble >= 0.35)


def held_out(pdf, spark, data_dir):
    """Return a job's test split, asserting that all trainable rows are present and only test rows are scored."""
    is_test = pdf.split == "test"
    assert (
        len(pdf)
        == pdf.txn_id.nunique()
        == select_trainable_rows(read_labelled_transactions(spark, data_dir)).count()
    )
    assert is_test.sum() == math.ceil(len(pdf) / 5) and pdf[~is_test].iloc[
        :, 3:
    ].isna().all(axis=None)
    return pdf[is_test]


def assert_metrics_match_scores(metrics_df, scores_pdf):
    assert dict(
        metrics_df.select("model", "threshold").collect()
    ) == SMALL_ENSEMBLE_SETTINGS.blend.thresholds(MODELS)
    for row in metrics_df.collect():
        labels = scores_pdf.is_anomaly
        scores = scores_pdf[row.model]
        flagged = scores >= row.threshold
        aucs = (average_precision(labels, scores), auroc(labels, scores))
        assert row[2:] == pytest.approx(
            (
                len(scores_pdf),
                *aucs,
                flagged[labels == 1].mean(),
                labels[flagged].mean(),
            )
        )


@pytest.mark.slow
def test_full_size_ensemble_detects_holdout_anomalies(spark, medium_dir, tmp_path):
    test_pdf = held_out(
        to_pandas(
            training.ensemble_training_run(spark, medium_dir, tmp_path), "txn_id"
        ),
        spark,
        medium_dir,
    )
    results = ResultFolder(spark, tmp_path)
    assert_ensemble_scores(test_pdf)
    assert (test_pdf.isolation.min(), test_pdf.isolation.max()) == (0, 1)
    assert_metrics_match_scores(results.read("model_metrics"), test_pdf)
    for model, min_ap in {
        "isolation": 0.35,
        "forest": 0.68,
        "boosting": 0.72,
        "ensemble": 0.75,
    }.items():
        assert (
            average_precision(test_pdf.is_anomaly, test_pdf[model]) >= min_ap
            and auroc(test_pdf.is_anomaly, test_pdf[model]) >= 0.82
        )

    importances = dict(
        results.read("importances").select("feature", "importance").collect()
    )
    assert (
        min(importances["num_items"], importances["sessions_today"])
        > importances["is_weekend"]
    )
    ensemble = Ensemble.load(spark, results.path("models"))
    assert [len(getattr(ensemble, model).trees) for model in MODELS] == [200, 200, 300]
    assert (
        0.005
        <= ensemble.score(read_live_transactions(spark, medium_dir))
        .agg(avg("flag"))
        .first()[0]
        <= 0.05
    )


def test_model_comparison_metrics_match_saved_scores(spark, small_dir, tmp_path):
    metrics_df = training.trained_model_comparison(
        spark, small_dir, tmp_path, SMALL_ENSEMBLE_SETTINGS
    )
    assert_metrics_match_scores(
        metrics_df,
        to_pandas(ResultFolder(spark, tmp_path).read("test_scores"), "txn_id"),
    )


def test_holdout_is_ranked_once_for_metrics_and_curves(
    spark, awkward_dir, tmp_path, monkeypatch
):
    calls, original_sweep = [], ranking.sweep
    monkeypatch.setattr(
        ranking,
        "sweep",
        lambda *args, **kwargs: calls.append(args) or original_sweep(*args, **kwargs),
    )
    assert (
        training.trained_model_comparison(
            spark, awkward_dir, tmp_path, SMALL_ENSEMBLE_SETTINGS
        ).count()
        == 4
    )
    assert len(calls) == 1


def test_supervised_models_are_independent_of_holdout_and_partitioning(
    spark, awkward_dir
):
    df = select_trainable_rows(read_labelled_transactions(spark, awkward_dir))
    train_df = df.where("txn_id < 3000")
    holdout_df = df.where("txn_id >= 3000")
    corrupted_df = holdout_df.withColumns(
        {"is_anomaly": 1 - col("is_anomaly"), "num_items": col("num_items") * 1000}
    )
    baseline = Ensemble.fit(train_df, SMALL_ENSEMBLE_SETTINGS)
    perturbed = Ensemble.fit(
        train_df.repartition(7), SMALL_ENSEMBLE_SETTINGS, holdout=corrupted_df
    )
    assert_same_rows(
        *(
            model.score_features(holdout_df).select("txn_id", "forest", "boosting")
            for model in (baseline, perturbed)
        )
    )


def test_boosting_uses_balanced_class_weights(spark):
    counts = {(0.0, 0): 9000, (0.0, 1): 20, (1.0, 0): 1000, (1.0, 1): 80}
    df = create_small_dataframe(
        spark,
        [row for row, count in counts.items() for _ in range(count)],
        "x double, is_anomaly int",
    )
    stump = BoostedTrees.fit(
        df, ["x"], BoostingSettings(trees=1, max_depth=1, row_share=1.0)
    )
    margins = {0.0: (0.2 - 0.9) / (0.2 + 0.9), 1.0: (0.8 - 0.1) / (0.8 + 0.1)}
    expected = {x: 1 / (1 + math.exp(-2 * margin)) for x, margin in margins.items()}
    assert dict(df.select("x", stump.score()).distinct().collect()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("kind", "settings"),
    [
        (RandomForest, ForestSettings(trees=5)),
        (BoostedTrees, BoostingSettings(trees=4)),
    ],
)
def test_flattened_trees_match_mllib_probabilities(
    spark, medium_dir, monkeypatch, kind, settings
):
    captured_args = []
    original_trees_of = BinnedRows.trees_of
    monkeypatch.setattr(
        BinnedRows,
        "trees_of",
        lambda *args: captured_args.extend(args) or original_trees_of(*args),
    )
    df = select_trainable_rows(read_labelled_transactions(spark, medium_dir))
    flat_model = kind.fit(df.where("txn_id % 2 = 0"), FEATURES, settings)

    binning = captured_args[0].binning
    mllib_model = captured_args[1]
    assembled_df = binning.transform(df).withColumn(
        "features", array_to_vector(array(*binning.getOutputCols()))
    )
    diff_df = mllib_model.transform(assembled_df).select(
        F.abs(vector_to_array("probability")[1] - flat_model.score()).alias("gap")
    )
    assert diff_df.agg(F.max("gap")).first()[0] < 1e-12


def test_binned_training_data_preserves_duplicate_rows(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 1000, 0, exp(id / 100)) AS x", "int(id % 2) AS is_anomaly"
    )
    weighted_df = BinnedRows.of(df, ["x"], ForestSettings().bins).weighted(
        (1.0, 7.0), 1.0
    )
    assert sorted(weighted_df.groupBy("is_anomaly", "weight").count().collect()) == [
        (0, 1.0, 1500),
        (1, 7.0, 1500),
    ]
    assert 128 < weighted_df.select("features").distinct().count() <= 256


def test_training_sample_has_exact_size_and_is_stratified_and_seeded(spark):
    df = spark.range(5000).selectExpr("id AS txn_id", "int(id % 10 = 0) AS is_anomaly")
    sample, repartitioned_sample = (
        TrainingSample.draw(input_df, 1000) for input_df in (df, df.repartition(3))
    )
    assert count_by_class(sample.rows) == sample.used == (
        900,
        100,
    ) and sample.available == (4500, 500)
    assert_same_rows(sample.rows, repartitioned_sample.rows)
    assert (
        sample.rows.intersect(TrainingSample.draw(df, 1000, seed=1).rows).count() < 400
    )
    assert (
        TrainingSample.draw(df, None).used
        == TrainingSample.draw(df, 5000).used
        == (4500, 500)
    )


def test_capped_training_run_reports_row_counts_and_scores_full_holdout(
    spark, awkward_dir, tmp_path, monkeypatch
):
    training_sets = []
    original_weighted = BinnedRows.weighted
    monkeypatch.setattr(
        BinnedRows,
        "weighted",
        lambda binned, *args: training_sets.append(binned)
        or original_weighted(binned, *args),
    )
    settings = dataclasses.replace(SMALL_ENSEMBLE_SETTINGS, max_training_rows=800)
    result_pdf = to_pandas(
        training.ensemble_training_run(spark, awkward_dir, tmp_path, settings), "txn_id"
    )
    assert_ensemble_scores(held_out(result_pdf, spark, awkward_dir))
    assert ResultFolder(spark, tmp_path).read("training_rows").first() == (
        (result_pdf.split == "train").sum(),
        800,
    )
    boosting_counts, forest_counts = sorted(
        (binned.normals, binned.anomalies) for binned in training_sets
    )
    assert sum(boosting_counts) == 800 and forest_counts == (
        boosting_counts[0],
        boosting_counts[0],
    )


def test_fit_raises_when_model_exceeds_node_limit(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "MAX_MODEL_NODES", 2)
    df = spark.range(100).selectExpr("double(id) AS x", "int(id > 50) AS is_anomaly")
    with pytest.raises(ValueError, match="too large to apply"):
        RandomForest.fit(df, ["x"], ForestSettings(trees=2))


def test_importance_is_highest_for_signal_and_zero_for_constant_feature(spark):
    features_pdf = pd.DataFrame(
        np.random.default_rng(9).normal(size=(2000, 2)), columns=["noise", "signal"]
    ).assign(flat=1.0)
    df = spark.createDataFrame(
        features_pdf.assign(is_anomaly=(features_pdf.signal > 1.5).astype("int32"))
    )
    forest = RandomForest.fit(df, list(features_pdf), ForestSettings(trees=10))
    ranked_pdf = to_pandas(forest.importance_ranking(spark), "sort_no")
    assert list(ranked_pdf.feature) == ["flat", "noise", "signal"]
    assert ranked_pdf.importance[
        0
    ] == 0 and ranked_pdf.importance.sum() == pytest.approx(1)


@pytest.mark.parametrize(
    ("rows", "message"),
    [([(1.0, 0), (2.0, 0)], "both classes"), ([(1.0, 0), (None, 1)], "null features")],
)
def test_invalid_training_data_raises_descriptive_error(spark, rows, message):
    with pytest.raises(ValueError, match=message):
        RandomForest.fit(
            create_small_dataframe(spark, rows, "x double, is_anomaly int"), ["x"]
        )


@pytest.mark.parametrize(
    ("job", "model"),
    [(training.random_forest, "forest"), (training.gradient_boosting, "boosting")],
)
def test_single_model_jobs_save_models_that_reproduce_holdout_scores(
    spark, awkward_dir, tmp_path, job, model
):
    test_pdf = held_out(
        to_pandas(job(spark, awkward_dir, tmp_path, SMALL_ENSEMBLE_SETTINGS), "txn_id"),
        spark,
        awkward_dir,
    )
    assert (
        list(test_pdf.flag) == list(test_pdf.score >= 0.3)
        and average_precision(test_pdf.is_anomaly, test_pdf.score) > 0.72
    )

    results = ResultFolder(spark, tmp_path)
    df = select_trainable_rows(read_labelled_transactions(spark, awkward_dir))
    if model == "forest":
        df = Scaler.from_frame(results.read("scaler")).transform(df)
        assert [row.share for row in results.read("oversampled_classes").collect()] == [
            0.5,
            0.5,
        ]
    saved_model = {"forest": RandomForest, "boosting": BoostedTrees}[model].from_frame(
        results.read(model)
    )
    rescored_pdf = to_pandas(
        df.withColumn("score", saved_model.score()), "txn_id"
    ).set_index("txn_id")
    np.testing.assert_allclose(rescored_pdf.score[test_pdf.txn_id], test_pdf.score)


def test_feature_importance_ranks_all_features(spark, awkward_dir):
    ranked_pdf = to_pandas(
        training.feature_importance(spark, awkward_dir, SMALL_ENSEMBLE_SETTINGS),
        "sort_no",
    )
    assert sorted(ranked_pdf.feature) == sorted(FEATURES) and list(
        ranked_pdf.sort_no
    ) == list(range(1, 8))
    assert (
        ranked_pdf.importance.is_monotonic_increasing
        and ranked_pdf.importance.sum() == pytest.approx(1)
    )


def test_learning_curve_matches_models_trained_for_same_number_of_rounds(
    spark, medium_dir, tmp_path
):
    curve_pdf = to_pandas(
        training.boosting_learning_curve(spark, medium_dir, SMALL_ENSEMBLE_SETTINGS),
        "round_no",
    ).set_index("round_no")
    assert list(curve_pdf.index) == [1, 2, 3, 4]
    for n_trees in (1, 4):
        settings = dataclasses.replace(
            SMALL_ENSEMBLE_SETTINGS, boosting=BoostingSettings(trees=n_trees)
        )
        splits_df = training.gradient_boosting(
            spark, medium_dir, tmp_path, settings
        ).select("txn_id", "split")
        df = select_trainable_rows(read_labelled_transactions(spark, medium_dir)).join(
            splits_df, "txn_id"
        )
        saved_model = BoostedTrees.from_frame(
            ResultFolder(spark, tmp_path).read("boosting")
        )
        scored_pdf = to_pandas(df.withColumn("score", saved_model.score()), "txn_id")
        for split, split_pdf in scored_pdf.groupby("split"):
            assert curve_pdf[f"n_{split}"][n_trees] == len(split_pdf)
            assert curve_pdf[f"{split}_ap"][n_trees] == pytest.approx(
                average_precision(split_pdf.is_anomaly, split_pdf.score)
            )


def test_time_split_breaks_timestamp_ties_by_txn_id(spark):
    df = spark.range(101).selectExpr(
        "50 - id AS txn_id", "TIMESTAMP_NTZ '2024-03-10 02:30:00' AS ts"
    )
    df = df.withColumn(
        "ts", expr("ts + INTERVAL '0.000001' SECOND * int(txn_id < -45)")
    )
    test_df = time_split(df).where("split = 'test'")
    assert sorted(row.txn_id for row in test_df.collect()) == [
        *range(-50, -45),
        *range(35, 51),
    ]
    assert time_split(df.limit(0)).count() == 0


def test_out_of_time_validation_scores_latest_20_percent(spark, awkward_dir):
    scored_pdf = to_pandas(
        training.out_of_time_validation(spark, awkward_dir, SMALL_ENSEMBLE_SETTINGS),
        "txn_id",
    )
    time_ordered_pdf = to_pandas(
        select_trainable_rows(read_labelled_transactions(spark, awkward_dir), "ts"),
        "ts",
        "txn_id",
    )
    assert list(scored_pdf.txn_id) == sorted(
        time_ordered_pdf.txn_id.tail(math.ceil(len(time_ordered_pdf) / 5))
    )
    assert_ensemble_scores(scored_pdf)
    assert average_precision(scored_pdf.is_anomaly, scored_pdf.ensemble) >= 0.75


def test_new_transactions_are_deduplicated_and_scored_independently_of_batch(
    spark, awkward_dir, tmp_path
):
    result_df = training.score_new_transactions(
        spark, awkward_dir, tmp_path, SMALL_ENSEMBLE_SETTINGS
    )
    live_df = read_live_transactions(spark, awkward_dir)
    scored_pdf = to_pandas(result_df, "txn_id")
    input_pdf = to_pandas(live_df.drop("memo", "merchant_id").distinct(), "txn_id")
    is_complete = input_pdf.notna().all(axis=1) & (input_pdf.amount > -1)
    assert list(scored_pdf.txn_id) == list(input_pdf.txn_id) and not is_complete.all()
    assert list(scored_pdf.status) == list(
        np.where(is_complete, "scored", "incomplete")
    )
    assert scored_pdf[~is_complete][list(SCORES)].isna().all(axis=None)
    assert_ensemble_scores(scored_pdf[is_complete])
    rescored_subset_df = Ensemble.load(spark, str(tmp_path / "models")).score(
        live_df.where("txn_id > 6240").distinct()
    )
    assert_same_rows(rescored_subset_df, result_df.where("txn_id > 6240"))
