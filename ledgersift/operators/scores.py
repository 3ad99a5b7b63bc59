"""Align, normalize, ensemble and flag scores from this library's models or from external services."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, first, row_number, when

from ledgersift.functions.features import LABEL, is_labelled
from ledgersift.functions.numeric import (
    as_column,
    as_flag,
    is_finite,
    min_max_scale,
    round_for_comparison,
)
from ledgersift.functions.tabular import inline_rows
from ledgersift.operators.joins import skew_safe_join, with_global_stats, find_hot_keys
from ledgersift.operators.quantiles import approx_quantiles, summarize
from ledgersift.operators.ranking import (
    condensed_points,
    compress_negatives,
    ranking_quality,
)
from ledgersift.workspace import materialize, repartition_if_underpartitioned

# The assumed fraction of anomalies when there are no labels.
CONTAMINATION = 0.01

_BEST_METRIC_TOLERANCE = 1e-9


@dataclass(frozen=True)
class EnsembleBlend:
    """Weights and thresholds for an ensemble of one outlier score, scaled to [0, 1], and two probabilities."""

    weights: tuple[float, float, float] = (0.20, 0.35, 0.45)
    outlier_threshold: float = 0.5
    probability_threshold: float = 0.30
    ensemble_threshold: float = 0.35

    def apply(
        self,
        scored_df: DataFrame,
        score_cols: Sequence[Column | str],
        decimal_scores: bool = False,
    ) -> DataFrame:
        """Add ``ensemble``, the weighted sum of the three scores, and its ``flag``. Both are null if any score is null.

        Set ``decimal_scores`` when the scores have only a few decimal places. The sum is then rounded before the
        comparison, so floating-point error cannot push a sum that equals the threshold below it.
        """
        ensemble = sum(
            weight * as_column(score)
            for weight, score in zip(self.weights, score_cols, strict=True)
        )
        comparison_score = (
            round_for_comparison("ensemble") if decimal_scores else col("ensemble")
        )
        flag = (comparison_score >= self.ensemble_threshold).cast("int")
        return scored_df.withColumn("ensemble", ensemble).withColumn("flag", flag)

    def thresholds(self, score_cols: Sequence[str]) -> dict[str, float]:
        """Return the inclusive threshold for each of the three score columns and for ``ensemble``."""
        outlier_col, *probability_cols = score_cols
        probability_thresholds = dict.fromkeys(
            probability_cols, self.probability_threshold
        )
        return {
            outlier_col: self.outlier_threshold,
            **probability_thresholds,
            "ensemble": self.ensemble_threshold,
        }


DEFAULT_BLEND = EnsembleBlend()


def deduplicate_scores(scores: DataFrame, by_txn: bool = False) -> DataFrame:
    """Deduplicate a ``(txn_id, scorer, score)`` table, keeping the highest finite score per transaction and scorer.

    ``by_txn`` returns the same rows partitioned and sorted by ``txn_id``, so a later join to the ledger can reuse the
    shuffle and sort. Hot keys are still deduplicated before that shuffle to avoid skew.
    """

    def keep_max_score(df: DataFrame) -> DataFrame:
        return df.groupBy("txn_id", "scorer").agg(F.max("score").alias("score"))

    valid_df = scores.where(is_finite("score")).select("txn_id", "scorer", "score")
    if not by_txn:
        return keep_max_score(valid_df)
    if hot_ids := find_hot_keys(scores, "txn_id"):
        is_hot = col("txn_id").isNotNull() & col("txn_id").isin(hot_ids)
        valid_df = valid_df.where(~is_hot).union(keep_max_score(valid_df.where(is_hot)))
    row_num = row_number().over(
        Window.partitionBy("txn_id", "scorer").orderBy(desc("score"))
    )
    return (
        valid_df.repartition("txn_id")
        .withColumn("_place", row_num)
        .where(col("_place") == 1)
        .drop("_place")
    )


def join_labels(scores: DataFrame, ledger: DataFrame, *columns: str) -> DataFrame:
    """Inner-join ``scores`` to the labelled transactions, adding the label and any extra ledger ``columns``."""
    return scores.join(
        ledger.where(is_labelled()).select("txn_id", LABEL, *columns), "txn_id"
    )


def pivot_scores(scores: DataFrame, scorers: Sequence[str]) -> DataFrame:
    """Pivot the finite scores from ``scorers`` to one row per transaction with a column per scorer and ``n_scores``."""
    return (
        scores.where(col("scorer").isin(*scorers) & is_finite("score"))
        .groupBy("txn_id")
        .agg(
            *(
                F.max(when(col("scorer") == name, col("score"))).alias(name)
                for name in scorers
            )
        )
        .withColumn("n_scores", sum(as_flag(col(name).isNotNull()) for name in scorers))
    )


def min_max_normalize(
    df: DataFrame, score_col: str, output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``, the score min-max scaled to [0, 1] within its group, or 0 if the group is constant."""
    bounds = df.groupBy(*keys).agg(
        F.min(score_col).alias("_lowest"), F.max(score_col).alias("_highest")
    )
    scaled = min_max_scale(score_col, col("_lowest"), col("_highest"))
    return (
        skew_safe_join(df, bounds, keys)
        .withColumn(output_col, scaled)
        .drop("_lowest", "_highest")
    )


def contamination_flags(
    df: DataFrame,
    score_col: str = "score",
    keys: Sequence[str] = (),
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Add each group's exact ``1 - contamination`` quantile as ``cutoff``, and ``flag`` scores strictly above it."""
    cutoffs = summarize(df, [score_col], keys, {"cutoff": 1 - contamination}).select(
        *keys, "cutoff"
    )
    return skew_safe_join(df, cutoffs, keys).withColumn(
        "flag", as_flag(col(score_col) > col("cutoff"))
    )


def estimate_cutoffs(
    df: DataFrame,
    score_col: str = "score",
    keys: Sequence[str] = (),
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Return one row per group with an approximate ``cutoff`` and exact counts of all scores and of those above it."""
    cutoffs = approx_quantiles(df, score_col, keys, {"cutoff": 1 - contamination}).drop(
        "n_values"
    )
    return (
        skew_safe_join(df, cutoffs, keys)
        .groupBy(*keys)
        .agg(
            count(score_col).alias("n_scores"),
            first("cutoff").alias("cutoff"),
            count_if(col(score_col) > col("cutoff")).alias("n_flagged"),
        )
    )


def top_k_by_score(
    df: DataFrame, score_col: str, keys: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows by score in each group, ranked in ``queue_no``. Ties go to the smaller ``txn_id``.

    Spark applies the limit before and after the shuffle, so a large group is never sent to one task in full.
    """
    row_num = row_number().over(
        Window.partitionBy(*keys).orderBy(
            round_for_comparison(score_col).desc(), "txn_id"
        )
    )
    return df.withColumn("queue_no", row_num).where(col("queue_no") <= k)


def search_ensemble_weights(
    labelled_df: DataFrame,
    score_cols: Sequence[str],
    step: int = 10,
    blend: EnsembleBlend = DEFAULT_BLEND,
) -> DataFrame:
    """Grid-search ensemble weights for ``score_cols`` and return the average precision of each candidate.

    The grid holds every combination of percentages, in multiples of ``step``, that sums to 100, plus the weights of
    ``blend``. Weights are returned in the ``w_<score>`` columns, and ``is_best`` marks the highest average precision.
    All candidates are evaluated in a single pass.
    """
    weight_cols = [f"w_{score}" for score in score_cols]
    keys = ["blend_no"]
    grid = {
        weights
        for weights in itertools.product(range(0, 101, step), repeat=len(score_cols))
        if sum(weights) == 100
    }
    grid.add(tuple(round(100 * weight) for weight in blend.weights))
    candidates = inline_rows(
        dict(zip(weight_cols, weights), blend_no=i)
        for i, weights in enumerate(sorted(grid))
    )
    ensemble = round_for_comparison(
        sum(col(weight) * col(score) for weight, score in zip(weight_cols, score_cols))
        / 100
    )
    scores_df = materialize(
        repartition_if_underpartitioned(labelled_df, "txn_id").select(
            LABEL, *score_cols
        )
    )
    # Scaling by 1e9 preserves order and ties, and whole numbers compress better in a shuffle.
    candidate_scores = scores_df.select("*", candidates).withColumn(
        "score", ensemble * 1e9
    )
    curve_points = condensed_points(
        compress_negatives(candidate_scores, keys), keys, weight=col("weight")
    )
    results = materialize(
        labelled_df.sparkSession.range(1)
        .select(candidates)
        .join(ranking_quality(curve_points, keys), keys, "left")
    )
    is_best = as_flag(
        col("_highest") - col("average_precision") <= _BEST_METRIC_TOLERANCE
    )
    return with_global_stats(
        results, results.agg(F.max("average_precision").alias("_highest"))
    ).select(*weight_cols, "average_precision", is_best.alias("is_best"))
