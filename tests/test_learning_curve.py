import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col

from ledgersift.operators import ranking
from ledgersift.operators.classifiers import BoostedTrees
from ledgersift.operators.trees import Tree
from tests.support import auroc, average_precision, configured, get_physical_plan


@pytest.mark.parametrize(("keys", "points_per_range"), [([], 10_000), (["side"], 300)])
def test_per_round_ranking_metrics_are_exact_across_batches_and_ranges(
    spark, monkeypatch, keys, points_per_range
):
    monkeypatch.setattr(ranking, "POINTS_PER_PACKED_RANGE", points_per_range)
    rng = np.random.default_rng(21)
    samples = pd.DataFrame(
        {"is_anomaly": rng.binomial(1, 0.2, 2000), "copies": rng.integers(1, 4, 2000)}
    )
    samples["side"], samples["fine"] = rng.choice(["left", None], 2000), rng.normal(
        samples.is_anomaly
    )
    samples["coarse"], samples["flat"], score_cols = (
        samples.fine.round(),
        0.5,
        ["flat", "coarse", "fine"],
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        df = spark.createDataFrame(samples)
        metrics = ranking.ranking_quality_by_round(
            df, keys, array(*score_cols), weight=col("copies")
        ).collect()

    assert len(metrics) == (6 if keys else 3)
    samples = samples.loc[samples.index.repeat(samples.copies)]
    for row in metrics:
        group = samples[samples.side.isna() == (row.side is None)] if keys else samples
        labels = group.is_anomaly
        scores = group[score_cols[row.round_no - 1]]
        expected = (
            len(group),
            labels.sum(),
            auroc(labels, scores),
            average_precision(labels, scores),
        )
        assert row[-4:] == pytest.approx(expected, rel=1e-12)


def test_learning_curve_does_not_explode_rows_per_tree(spark, stored_plans):
    stump = Tree(
        np.zeros(3, int),
        np.full(3, 0.5),
        np.array([1, 2, 1, 1, 2, 2]),
        np.array([0.0, -1.0, 1.0]),
    )
    df = spark.range(16).selectExpr(
        "double(id % 2) AS x", "int(id IN (1, 3)) AS is_anomaly", "id < 8 AS is_early"
    )
    curve_df = BoostedTrees(("x",), (stump, stump)).learning_curve(df, ["is_early"])
    assert not any(
        "Generate" in plan for plan in (*stored_plans, get_physical_plan(curve_df))
    )
    assert sorted(curve_df.collect()) == [
        *((False, round_no, 8, 0, None, None) for round_no in (1, 2)),
        *((True, round_no, 8, 2, 10 / 12, 0.5) for round_no in (1, 2)),
    ]
