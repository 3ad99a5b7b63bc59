"""Jobs that align, blend and evaluate third-party risk scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ledgersift.functions.clock import calendar_date
from ledgersift.functions.detectors import apply_threshold
from ledgersift.functions.features import LABEL
from ledgersift.functions.numeric import is_finite, round_for_comparison
from ledgersift.operators import ranking, scores
from ledgersift.operators.scores import DEFAULT_BLEND, EnsembleBlend
from ledgersift.sources.schemas import RISK_SCORES
from ledgersift.sources.tables import read_labelled_transactions, read_table
from ledgersift.workspace import materialize

# Ensemble scorers, in order: the unbounded outlier scorer, then the two that output probabilities.
OUTLIER_SCORER = "device"
BLENDED_SCORERS = (OUTLIER_SCORER, "network", "issuer")

QUEUE_SIZE = 20


def align_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot device, network and issuer scores to one row per scored transaction and left join the labels."""
    pivoted_df = scores.pivot_scores(
        read_table(spark, data_dir, RISK_SCORES), BLENDED_SCORERS
    )
    joined_df = pivoted_df.join(
        read_labelled_transactions(spark, data_dir), "txn_id", "left"
    )
    return joined_df.select("txn_id", LABEL, *BLENDED_SCORERS, "n_scores")


def normalize_and_flag_scores(
    spark: SparkSession, data_dir: str, blend: EnsembleBlend = DEFAULT_BLEND
) -> DataFrame:
    """Min-max normalize scores per scorer and flag those that reach the threshold.

    The unbounded scorer is thresholded on its normalized score, the others on their raw scores.
    """
    finite_df = read_table(spark, data_dir, RISK_SCORES).where(is_finite("score"))
    normalized_df = scores.min_max_normalize(
        finite_df, "score", "normalized", ["scorer"]
    ).dropDuplicates(["txn_id", "scorer"])
    outlier_flag = apply_threshold("normalized", blend.outlier_threshold)
    probability_flag = apply_threshold("score", blend.probability_threshold)
    flag = when(col("scorer") == OUTLIER_SCORER, outlier_flag).otherwise(
        probability_flag
    )
    return normalized_df.withColumn("flag", flag)


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each scorer's top 1% of scores using an exact quantile cutoff. Labels are not used."""
    return scores.contamination_flags(
        materialize(_read_deduplicated_scores(spark, data_dir)), keys=["scorer"]
    )


def approx_contamination_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's approximate top-1% cutoff and the exact number of scores above it."""
    return scores.estimate_cutoffs(
        materialize(_read_deduplicated_scores(spark, data_dir).drop("txn_id")),
        keys=["scorer"],
    )


def ensemble_score(
    spark: SparkSession, data_dir: str, blend: EnsembleBlend = DEFAULT_BLEND
) -> DataFrame:
    """Compute the ensemble score and flag for each transaction that has all three scores."""
    ensemble_df = _with_ensemble_score(_read_complete_scores(spark, data_dir), blend)
    return ensemble_df.select(
        "txn_id",
        col(OUTLIER_SCORER).alias(f"{OUTLIER_SCORER}_norm"),
        "ensemble",
        "flag",
    )


def daily_review_queue(
    spark: SparkSession, data_dir: str, size: int = QUEUE_SIZE
) -> DataFrame:
    """Return each day's top ``size`` transactions by ensemble score for analyst review."""
    ledger_df = read_labelled_transactions(spark, data_dir).select(
        "txn_id", "merchant_id", calendar_date("ts").alias("txn_date")
    )
    candidates_df = _with_ensemble_score(
        _read_complete_scores(spark, data_dir).join(ledger_df, "txn_id")
    )
    queue_df = scores.top_k_by_score(candidates_df, "ensemble", ["txn_date"], size)
    return queue_df.select("txn_date", "queue_no", "txn_id", "merchant_id", "ensemble")


def ensemble_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search ensemble weights in 10% steps, plus the default weights, for the highest average precision."""
    return scores.search_ensemble_weights(
        _labelled_ensemble_scores(spark, data_dir), BLENDED_SCORERS
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three scorers and their ensemble on labelled transactions that have all three scores."""
    labelled_df = _labelled_ensemble_scores(spark, data_dir).withColumn(
        "ensemble", round_for_comparison("ensemble")
    )
    return ranking.compare_models(
        labelled_df, DEFAULT_BLEND.thresholds(BLENDED_SCORERS)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's confusion counts at every distinct score threshold."""
    return _scorer_sweep(spark, data_dir).select(
        "scorer", "point_no", "threshold", "tp", "fp", "fn", "tn"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's ROC curve, dropping redundant intermediate points."""
    return ranking.roc_curve(_scorer_sweep(spark, data_dir), ["scorer"])


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's precision-recall curve, with the precision of a random scorer as its baseline."""
    return ranking.pr_curve(_scorer_sweep(spark, data_dir), ["scorer"])


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each scorer's alert threshold for the best F1 on labelled transactions."""
    return ranking.best_f1_threshold(_scorer_points(spark, data_dir), ["scorer"])


def scorer_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's exact AUROC and average precision over all labelled transactions it scored."""
    return ranking.ranking_quality(_scorer_points(spark, data_dir), ["scorer"])


def merchant_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUROC and average precision per scorer and merchant to find where a scorer underperforms."""
    group_keys = ["scorer", "merchant_id"]
    labelled_df = _read_labelled_scores(spark, data_dir, "merchant_id", by_txn=True)
    return ranking.ranking_quality(
        ranking.score_points(labelled_df, group_keys), group_keys
    )


def approx_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scorer's AUROC and average precision without sorting its scores."""
    return ranking.estimate_ranking_quality(
        _read_labelled_scores(spark, data_dir), ["scorer"]
    )


def _read_deduplicated_scores(
    spark: SparkSession, data_dir: str, by_txn: bool = False
) -> DataFrame:
    return scores.deduplicate_scores(read_table(spark, data_dir, RISK_SCORES), by_txn)


def _read_labelled_scores(
    spark: SparkSession, data_dir: str, *columns: str, by_txn: bool = False
) -> DataFrame:
    """Read deduplicated scores and join them to their labels.

    ``by_txn`` avoids a shuffle. It returns the same rows partitioned differently, which would change
    approximate quantile estimates.
    """
    deduplicated_df = _read_deduplicated_scores(spark, data_dir, by_txn)
    return scores.join_labels(
        deduplicated_df, read_labelled_transactions(spark, data_dir), *columns
    )


def _scorer_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.score_points(
        _read_labelled_scores(spark, data_dir, by_txn=True), ["scorer"]
    )


def _scorer_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.sweep(_scorer_points(spark, data_dir), ["scorer"])


def _read_complete_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    pivoted_df = scores.pivot_scores(
        read_table(spark, data_dir, RISK_SCORES), BLENDED_SCORERS
    )
    return pivoted_df.where(col("n_scores") == len(BLENDED_SCORERS)).drop("n_scores")


def _with_ensemble_score(
    pivoted_df: DataFrame, blend: EnsembleBlend = DEFAULT_BLEND
) -> DataFrame:
    """Min-max normalize the unbounded score over the input rows only, then compute the ensemble score."""
    normalized_df = scores.min_max_normalize(
        materialize(pivoted_df), OUTLIER_SCORER, OUTLIER_SCORER
    )
    return blend.apply(normalized_df, BLENDED_SCORERS, decimal_scores=True)


def _labelled_ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_ensemble_score(
        scores.join_labels(
            _read_complete_scores(spark, data_dir),
            read_labelled_transactions(spark, data_dir),
        )
    )
