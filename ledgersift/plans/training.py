"""Model training jobs: train the isolation forest, random forest and boosted trees, then blend their scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgersift.functions.detectors import apply_threshold
from ledgersift.functions.features import FEATURES, LABEL
from ledgersift.operators import metrics, ranking
from ledgersift.operators.classifiers import BoostedTrees, RandomForest
from ledgersift.operators.ensemble import (
    DEFAULT_ENSEMBLE,
    MODELS,
    SCORES,
    Ensemble,
    EnsembleSettings,
)
from ledgersift.operators.isolation import IsolationForest
from ledgersift.operators.oversampling import smote
from ledgersift.operators.sampling import (
    TrainingSample,
    is_test,
    stratified_split,
    time_split,
    class_weights_from_counts,
)
from ledgersift.operators.scaling import (
    Scaler,
    select_complete_rows,
    select_trainable_rows,
)
from ledgersift.operators.scores import contamination_flags
from ledgersift.operators.upkeep import deduplicate_feed
from ledgersift.sources.results import ResultFolder
from ledgersift.sources.schemas import TRANSACTION_TYPES
from ledgersift.sources.tables import read_live_transactions, read_labelled_transactions
from ledgersift.workspace import (
    materialize_as_parquet,
    create_small_dataframe,
    repartition_across_cores,
    repartition_if_underpartitioned,
    repartition_by_range,
)

ALL_TRAINING_ROWS = EnsembleSettings(max_training_rows=None)


def train_stage(
    ledger_df: DataFrame,
    results: ResultFolder,
    settings: EnsembleSettings = DEFAULT_ENSEMBLE,
) -> dict[str, DataFrame]:
    """Train and evaluate the ensemble, save it as ``models``, and return the output tables read back from storage.

    These are ``test_scores``, ``train_ids``, ``split_counts``, ``training_rows``, ``importances``, ``model_metrics``,
    ``ensemble_report``, ``roc_curves`` and ``pr_curves``.
    """
    split_df = _prepare_holdout_split(ledger_df, settings)
    train_df = split_df.where(~is_test())
    holdout_df = split_df.where(is_test())
    ensemble = Ensemble.fit(train_df, settings, holdout_df)
    ensemble.save(results.spark, results.path("models"))
    split_counts = {"train": ensemble.n_rows_available, "test": holdout_df.count()}
    split_counts["unusable"] = ledger_df.count() - sum(split_counts.values())
    training_counts = [(ensemble.n_rows_available, ensemble.n_rows_used)]
    saved_tables = results.write_all(
        test_scores=ensemble.score_features(_partition_by_features(holdout_df)),
        train_ids=train_df.drop(*FEATURES),
        split_counts=create_small_dataframe(
            results.spark, split_counts.items(), "name string, n_rows bigint"
        ),
        training_rows=create_small_dataframe(
            results.spark, training_counts, "n_available bigint, n_used bigint"
        ),
        importances=ensemble.forest.importance_ranking(results.spark),
    )
    scores_df = saved_tables["test_scores"]
    thresholds = settings.blend.thresholds(MODELS)
    sweep_df = ranking.sweep(
        ranking.model_score_points(scores_df, list(thresholds)), ["model"]
    )
    return saved_tables | results.write_all(
        model_metrics=ranking.compare_models(
            scores_df, thresholds, swept=sweep_df
        ).withColumnRenamed("n_cases", "n_test"),
        ensemble_report=metrics.classification_report(
            metrics.confusion_counts(scores_df, {"ensemble": "flag"})
        ),
        roc_curves=ranking.roc_curve(sweep_df, ["model"]),
        pr_curves=ranking.pr_curve(sweep_df, ["model"]),
    )


def ensemble_training_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: EnsembleSettings = DEFAULT_ENSEMBLE,
) -> DataFrame:
    """Train the three models on 80% of the usable ledger rows, then score the 20% holdout and blend the scores.

    Returns one row per usable transaction; training rows have null scores. Use ``Ensemble.load`` to load the saved
    ``models``.
    """
    saved_tables = train_stage(
        read_labelled_transactions(spark, data_dir),
        ResultFolder(spark, output_dir),
        settings,
    )
    return saved_tables["test_scores"].unionByName(
        saved_tables["train_ids"], allowMissingColumns=True
    )


def trained_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: EnsembleSettings = DEFAULT_ENSEMBLE,
) -> DataFrame:
    """Compare the three trained models and their blend on the holdout by ranking quality, recall and precision."""
    return train_stage(
        read_labelled_transactions(spark, data_dir),
        ResultFolder(spark, output_dir),
        settings,
    )["model_metrics"]


def isolation_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: EnsembleSettings = DEFAULT_ENSEMBLE,
) -> DataFrame:
    """Score every complete transaction with an unsupervised isolation forest and flag the top 1% by default.

    Saves the model as ``isolation``, the scores as ``isolation_scores`` and the flag count as ``isolation_summary``.
    """
    results = ResultFolder(spark, output_dir)
    complete_df = select_complete_rows(
        read_labelled_transactions(spark, data_dir), LABEL
    )
    forest = IsolationForest.fit(
        complete_df, FEATURES, settings.isolation, settings.seed
    )
    scores_df = repartition_if_underpartitioned(complete_df, "txn_id").select(
        "txn_id", LABEL, forest.score().alias("score")
    )
    saved_tables = results.write_all(
        isolation=forest.to_frame(spark), isolation_scores=scores_df
    )
    flagged_df = contamination_flags(
        saved_tables["isolation_scores"], contamination=settings.isolation.contamination
    )
    results.write(
        "isolation_summary", metrics.flag_summary(flagged_df, {"isolation": "flag"})
    )
    return flagged_df.drop("cutoff")


def random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: EnsembleSettings = DEFAULT_ENSEMBLE,
) -> DataFrame:
    """Train a random forest on oversampled training rows, and score and flag the holdout.

    Saves the ``scaler``, the ``forest`` and the class counts before and after SMOTE (``training_classes`` and
    ``oversampled_classes``).
    """
    results = ResultFolder(spark, output_dir)
    split_df = _prepare_holdout_split(
        read_labelled_transactions(spark, data_dir), settings
    )
    scaler, sample, forest = _fit_forest(split_df, settings)
    results.write_all(
        scaler=scaler.to_frame(spark),
        forest=forest.to_frame(spark),
        training_classes=sample.report(),
        oversampled_classes=class_weights_from_counts(
            spark, (sample.used[0], max(sample.used))
        ),
    )
    return _score_holdout(scaler.transform(split_df), forest.score(), settings)


def feature_importance(
    spark: SparkSession, data_dir: str, settings: EnsembleSettings = DEFAULT_ENSEMBLE
) -> DataFrame:
    """Rank the features by random forest feature importance."""
    _, _, forest = _fit_forest(
        _prepare_holdout_split(read_labelled_transactions(spark, data_dir), settings),
        settings,
    )
    return forest.importance_ranking(spark)


def gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: EnsembleSettings = ALL_TRAINING_ROWS,
) -> DataFrame:
    """Train class-weighted boosted trees on all training rows, and score and flag the holdout.

    Saves the model as ``boosting``, and the class counts and anomaly class weight as ``training_classes``.
    """
    results = ResultFolder(spark, output_dir)
    split_df = _prepare_holdout_split(
        read_labelled_transactions(spark, data_dir), settings
    )
    sample = TrainingSample.draw(
        split_df.where(~is_test()), settings.max_training_rows, settings.seed
    )
    model = BoostedTrees.fit(sample.rows, FEATURES, settings.boosting, settings.seed)
    results.write_all(boosting=model.to_frame(spark), training_classes=sample.report())
    return _score_holdout(split_df, model.score(), settings)


def boosting_learning_curve(
    spark: SparkSession, data_dir: str, settings: EnsembleSettings = DEFAULT_ENSEMBLE
) -> DataFrame:
    """Compute training and holdout average precision after each boosting round, to show where it plateaus."""
    split_df = _prepare_holdout_split(
        read_labelled_transactions(spark, data_dir), settings
    )
    sample = TrainingSample.draw(
        split_df.where(~is_test()), settings.max_training_rows, settings.seed
    )
    model = BoostedTrees.fit(sample.rows, FEATURES, settings.boosting, settings.seed)
    return (
        model.learning_curve(split_df, ["split"])
        .groupBy("round_no")
        .agg(
            F.max(when(~is_test(), col("n_cases"))).alias("n_train"),
            F.max(when(is_test(), col("n_cases"))).alias("n_test"),
            F.max(when(~is_test(), col("average_precision"))).alias("train_ap"),
            F.max(when(is_test(), col("average_precision"))).alias("test_ap"),
        )
    )


def out_of_time_validation(
    spark: SparkSession, data_dir: str, settings: EnsembleSettings = DEFAULT_ENSEMBLE
) -> DataFrame:
    """Train the ensemble on earlier transactions and score the latest 20% to simulate production use."""
    split_df = time_split(
        materialize_as_parquet(
            select_trainable_rows(read_labelled_transactions(spark, data_dir), "ts")
        )
    ).drop("ts")
    ensemble = Ensemble.fit(split_df.where(~is_test()), settings)
    return ensemble.score_features(
        repartition_across_cores(split_df.where(is_test()), "txn_id")
    ).select("txn_id", LABEL, *SCORES)


def train_and_save(
    ledger_df: DataFrame, path: str, settings: EnsembleSettings = DEFAULT_ENSEMBLE
) -> None:
    """Train the ensemble on every usable row of the ledger, and save it for scoring new transactions."""
    Ensemble.fit(
        materialize_as_parquet(select_trainable_rows(ledger_df)), settings
    ).save(ledger_df.sparkSession, path)


def score_new_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: EnsembleSettings = DEFAULT_ENSEMBLE,
) -> DataFrame:
    """Train the ensemble and save it as ``models``, then reload it, score the feed and write ``scored_batch``."""
    results = ResultFolder(spark, output_dir)
    train_and_save(
        read_labelled_transactions(spark, data_dir), results.path("models"), settings
    )
    batch_df = repartition_across_cores(
        deduplicate_feed(
            read_live_transactions(spark, data_dir).select(*TRANSACTION_TYPES)
        ),
        "txn_id",
    )
    return results.write(
        "scored_batch", Ensemble.load(spark, results.path("models")).score(batch_df)
    )


def _prepare_holdout_split(
    ledger_df: DataFrame, settings: EnsembleSettings
) -> DataFrame:
    """Return the usable rows with a stratified ``split``, materializing them so training scans the ledger only once."""
    return stratified_split(
        materialize_as_parquet(select_trainable_rows(ledger_df)), settings.seed
    )


def _partition_by_features(df: DataFrame) -> DataFrame:
    """Range-partition by feature values to co-locate similar rows.

    Rows on the same side of every split threshold are scored only once per task. ``txn_id`` breaks ties to avoid skew.
    """
    return repartition_by_range(df, *reversed(FEATURES), "txn_id")


def _fit_forest(
    split_df: DataFrame, settings: EnsembleSettings
) -> tuple[Scaler, TrainingSample, RandomForest]:
    train_df = split_df.where(~is_test())
    scaler = Scaler.fit(train_df)
    sample = TrainingSample.draw(
        scaler.transform(train_df), settings.max_training_rows, settings.seed
    )
    balanced_df = smote(
        sample.rows,
        FEATURES,
        settings.smote_neighbours,
        settings.seed,
        sizes=sample.used,
    )
    return (
        scaler,
        sample,
        RandomForest.fit(balanced_df, FEATURES, settings.forest, settings.seed),
    )


def _score_holdout(
    split_df: DataFrame, score: Column, settings: EnsembleSettings
) -> DataFrame:
    """Return all rows with their split, populating ``score`` and ``flag`` for holdout rows only."""
    flag = apply_threshold("score", settings.blend.probability_threshold)
    scored_df = (
        repartition_if_underpartitioned(split_df.where(is_test()), "txn_id")
        .withColumn("score", score)
        .withColumn("flag", flag)
    )
    return scored_df.unionByName(
        split_df.where(~is_test()), allowMissingColumns=True
    ).drop(*FEATURES)
