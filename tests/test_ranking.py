import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, spark_partition_id

from ledgersift.operators import ranking
from ledgersift.operators.scores import DEFAULT_BLEND, search_ensemble_weights
from ledgersift.plans import scoring
from ledgersift.workspace import create_small_dataframe
from tests.support import (
    assert_same_rows,
    auroc,
    average_precision,
    configured,
    to_pandas,
)


def test_compare_models_matches_known_values(spark):
    df = create_small_dataframe(
        spark,
        [(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.4), (1, 0.3), (0, 0.1)],
        "is_anomaly int, m double",
    )
    row = ranking.compare_models(df, {"m": 0.3}).first()
    assert row[2:] == pytest.approx((6, 34 / 45, 13 / 18, 1.0, 0.6))


def test_blended_decimal_score_at_threshold_is_flagged(spark):
    scores = [(0.35, 0.35, 0.35), (0.0, 0.1, 0.7), (0.0, 0.1, 0.69), (None, 1.0, 1.0)]
    df = create_small_dataframe(spark, scores, "a double, b double, c double")
    assert [
        row.flag
        for row in DEFAULT_BLEND.apply(df, "abc", decimal_scores=True).collect()
    ] == [1, 1, 0, None]


def test_blended_model_score_is_not_rounded_up_to_threshold(spark):
    df = create_small_dataframe(
        spark, [[0.35 - 1e-10] * 3, [0.35 + 1e-10] * 3], "a double, b double, c double"
    )
    assert [row.flag for row in DEFAULT_BLEND.apply(df, "abc").collect()] == [0, 1]


def make_score_points(spark, labels_by_rank):
    rows = [
        ("m", label, -float(rank))
        for rank, tied_labels in enumerate(labels_by_rank)
        for label in tied_labels
    ]
    return ranking.score_points(
        create_small_dataframe(
            spark, rows, "scorer string, is_anomaly int, score double"
        ),
        ["scorer"],
    )


def test_roc_and_pr_curves_match_known_values(spark):
    sweep_df = ranking.sweep(
        make_score_points(spark, [[1], [1], [1], [0], [0, 0], [0, 0]]), ["scorer"]
    )
    # Points 2 and 5 lie between equal steps and are dropped. Point 4 is collinear but kept: its next step is longer.
    expected_roc = [
        (0, np.nan, 0, 0),
        (1, 1, 0, 1 / 3),
        (2, 0.6, 0, 1),
        (3, 0.4, 0.2, 1),
        (4, 0, 1, 1),
    ]
    np.testing.assert_allclose(
        to_pandas(ranking.roc_curve(sweep_df, ["scorer"]).drop("scorer"), "point_no"),
        expected_roc,
    )
    curve = to_pandas(ranking.pr_curve(sweep_df, ["scorer"]), "point_no")
    np.testing.assert_allclose(curve.precision, [1, 1, 1, 1, 3 / 4, 3 / 6, 3 / 8])
    np.testing.assert_allclose(curve.recall, [0, 1 / 3, 2 / 3, 1, 1, 1, 1])
    assert set(curve.baseline) == {3 / 8}


def test_best_f1_breaks_ties_by_highest_threshold(spark):
    best = ranking.best_f1_threshold(
        make_score_points(spark, [[1], [0], [0], [1], [0]]), ["scorer"]
    ).first()
    assert best == ("m", 0.0, 1, 0, 1, 1.0, 0.5, 2 / 3)


def test_weight_search_matches_known_values(spark):
    rows = [(1, 1, 1.0, 0.0, 0.5), (2, 0, 0.0, 1.0, 0.5)]
    actual = search_ensemble_weights(
        create_small_dataframe(
            spark, rows, "txn_id int, is_anomaly int, a double, b double, c double"
        ),
        "abc",
    )
    outcomes = [
        (row.w_a > row.w_b, row.average_precision, row.is_best)
        for row in actual.collect()
    ]
    assert len(outcomes) == 67 and set(outcomes) == {(True, 1.0, 1), (False, 0.5, 0)}


def test_weight_search_avoids_sorting_full_cross_join(spark, monkeypatch):
    def condensed_points_spy(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        return ranking.condensed_points(df, *args, **kwargs)

    sorted_row_counts = []
    rng = np.random.default_rng(8)
    monkeypatch.setattr(
        "ledgersift.operators.scores.condensed_points", condensed_points_spy
    )
    pdf = pd.DataFrame(
        {"txn_id": np.arange(5000) // 2, "is_anomaly": rng.binomial(1, 0.01, 5000)}
    )
    pdf[list("abc")] = rng.normal(pdf.is_anomaly, size=(3, 5000)).T.round(2)
    actual = search_ensemble_weights(spark.createDataFrame(pdf), "abc").collect()
    assert len(actual) == 67 and sorted_row_counts[0] < 67 * 5000 / 20
    for row in actual:
        blended = ((row.w_a * pdf.a + row.w_b * pdf.b + row.w_c * pdf.c) / 100).round(9)
        assert row.average_precision == pytest.approx(
            average_precision(pdf.is_anomaly, blended), rel=1e-12
        )


@pytest.fixture(scope="module")
def cases():
    """Return scores that are hard to bin: heavy ties, a narrow range, and negatives clustered below the top positives."""
    rng = np.random.default_rng(4)
    labels = (rng.random(12_000) < 0.4).astype("int32")
    signal = rng.normal(labels * 1.5, 1)
    scores = {
        "smooth": signal,
        "tied": signal.round(),
        "narrow": 1e6 + signal * 1e-6,
        "inverted": -signal,
        "wall": np.where(labels == 1, signal, 4 + rng.random(len(labels)) * 1e-9),
        None: np.zeros(len(labels)),
    }
    return pd.concat(
        pd.DataFrame({"scorer": name, "score": scores[name], "is_anomaly": labels})
        for name in scores
    )


@pytest.mark.parametrize("to_points", [ranking.score_points, ranking.condensed_points])
def test_exact_auc_matches_reference_across_partition_boundaries(
    spark, as_if_large, cases, to_points
):
    points = to_points(spark.createDataFrame(cases), ["scorer"])
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        actual = ranking.ranking_quality(points, ["scorer"]).collect()
    assert len(actual) == 6
    for row in actual:
        group = cases[
            cases.scorer.isna() if row.scorer is None else cases.scorer == row.scorer
        ]
        expected = (
            auroc(group.is_anomaly, group.score),
            average_precision(group.is_anomaly, group.score),
        )
        assert row[1:] == pytest.approx(
            (len(group), group.is_anomaly.sum(), *expected), rel=1e-10
        )


def test_best_f1_prunes_thresholds_before_sweep(spark, monkeypatch):
    sweep_inputs, original_sweep = [], ranking.sweep
    monkeypatch.setattr(
        ranking,
        "sweep",
        lambda *args, **kwargs: sweep_inputs.append(args[0])
        or original_sweep(*args, **kwargs),
    )
    df = spark.range(20_000).selectExpr(
        "id / 20000 AS score", "int(id >= 19800 OR id % 1000 = 0) AS is_anomaly"
    )
    assert ranking.best_f1_threshold(ranking.score_points(df, []), []).first()[:4] == (
        0.99,
        200,
        0,
        20,
    )
    assert sweep_inputs[0].count() < 2000


def test_best_f1_matches_exhaustive_search(spark, cases):
    edge_cases = [
        -np.inf,
        -1e308,
        -5e-324,
        -0.0,
        0.0,
        5e-324,
        0.5,
        0.5,
        0.501,
        1.79e308,
        np.inf,
        None,
    ]
    rows = [
        (name, score, label)
        for name, label in [("normals", 0), ("anomalies", 1)]
        for score in edge_cases
    ]
    rows += [
        ("mixed", score, label)
        for label in (0, 1, 2, None)
        for score in edge_cases[:-3]
    ]
    rows += cases.itertuples(index=False)
    df = create_small_dataframe(
        spark, rows, "scorer string, score double, is_anomaly int"
    )
    actual = ranking.best_f1_threshold(
        ranking.score_points(df, ["scorer"]), ["scorer"]
    ).collect()
    assert len(actual) == 9
    for row in actual:
        group = [
            (score, label)
            for name, score, label in rows
            if name == row.scorer and score is not None
        ]
        negatives, positives = (
            np.sort([score for score, label in group if label == target])
            for target in (0, 1)
        )
        thresholds = np.union1d(negatives, positives)
        fp, tp = (
            len(scores) - scores.searchsorted(thresholds)
            for scores in (negatives, positives)
        )
        best = max(zip(2 * tp / (tp + fp + len(positives)), thresholds, tp, fp))
        assert (row.f1, row.threshold, row.tp, row.fp) == best


def assert_pooling_preserves_auc(df):
    pooled = ranking.condensed_points(
        ranking.compress_negatives(df, ["scorer"]), ["scorer"], weight=col("weight")
    )
    unpooled = ranking.score_points(df, ["scorer"])
    assert_same_rows(
        ranking.ranking_quality(pooled, ["scorer"]),
        ranking.ranking_quality(unpooled, ["scorer"]),
    )


def test_pooling_is_exact_when_positives_exceed_broadcast_limit(
    spark, monkeypatch, cases
):
    broadcast_dfs = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    monkeypatch.setattr(ranking, "MAX_POOLING_CUTS", 3000)
    assert_pooling_preserves_auc(spark.createDataFrame(cases))
    (cut_points,) = (df for df in broadcast_dfs if "_cuts" in df.columns)
    assert 1000 < cut_points.select(explode("_cuts")).count() <= 3000


@pytest.mark.parametrize("max_cuts", [ranking.MAX_POOLING_CUTS, 3])
def test_pooling_preserves_auc_for_edge_case_groups(spark, monkeypatch, max_cuts):
    monkeypatch.setattr(ranking, "MAX_POOLING_CUTS", max_cuts)
    edge_cases = [-np.inf, -1.0, -0.0, 0.0, 0.5, 0.5, 2.0, np.inf, None]
    rows = [
        (name, label, score)
        for name, label in [("normals", 0), ("anomalies", 1), (None, 0)]
        for score in edge_cases
    ]
    rows += [
        ("mixed", label, score) for label in (0, 1, 2, None) for score in edge_cases
    ]
    rows += [(None, 1, 0.0), (None, 1, 1.0), ("unsettled", None, 1.0)]
    assert_pooling_preserves_auc(
        create_small_dataframe(
            spark, rows, "scorer string, is_anomaly int, score double"
        )
    )


@pytest.mark.parametrize(
    ("points_per_range", "n_parts"), [(ranking.POINTS_PER_RANGE, 8), (800, 20)]
)
def test_sweep_splits_large_group_into_balanced_partitions(
    spark, as_if_large, monkeypatch, points_per_range, n_parts
):
    monkeypatch.setattr(ranking, "POINTS_PER_RANGE", points_per_range)
    df = spark.range(16_000).selectExpr(
        "'only' AS scorer", "sqrt(id) AS score", "int(id % 9 = 0) AS is_anomaly"
    )
    sweep_df = ranking.sweep(ranking.score_points(df, ["scorer"]), ["scorer"])
    partition_sizes = [
        row["count"] for row in sweep_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert partition_sizes == pytest.approx([16_000 / n_parts] * n_parts, rel=0.4)


def assert_close_estimates(estimated, exact):
    estimated = to_pandas(estimated, "scorer")
    exact = to_pandas(exact, "scorer")
    pd.testing.assert_frame_equal(estimated.iloc[:, :3], exact.iloc[:, :3])
    np.testing.assert_allclose(estimated.auroc, exact.auroc, atol=0.001)
    np.testing.assert_allclose(
        estimated.average_precision, exact.average_precision, atol=0.006
    )


def test_approx_auc_is_within_error_bounds_for_pathological_scores(spark, cases):
    df = spark.createDataFrame(cases)
    exact = ranking.ranking_quality(ranking.score_points(df, ["scorer"]), ["scorer"])
    assert_close_estimates(ranking.estimate_ranking_quality(df, ["scorer"]), exact)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_auc_is_within_error_bounds_for_external_scorers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = scoring.scorer_ranking_quality(spark, data_dir)
    assert_close_estimates(scoring.approx_ranking_quality(spark, data_dir), exact)
