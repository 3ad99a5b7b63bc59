import numpy as np
import pandas as pd
import pytest

from ledgersift.operators.isolation import (
    IsolationForest,
    IsolationSettings,
    expected_path_length,
)
from ledgersift.operators.scaling import select_complete_rows
from ledgersift.plans.training import isolation_forest
from ledgersift.sources.results import ResultFolder
from ledgersift.sources.tables import read_labelled_transactions
from ledgersift.workspace import create_small_dataframe
from tests.support import assert_same_rows, auroc, average_precision, to_pandas


def compute_isolation_scores(spark, values):
    df = create_small_dataframe(spark, enumerate(values), "txn_id bigint, x double")
    return [
        row[0] for row in df.select(IsolationForest.fit(df, ["x"]).score()).collect()
    ]


def test_expected_path_lengths():
    assert [expected_path_length(n) for n in (0, 1, 2, 256)] == pytest.approx(
        [0, 0, 1, 10.244771]
    )


@pytest.mark.parametrize("n_rows", [1, 2, 600])
def test_identical_rows_score_one_half(spark, n_rows):
    assert compute_isolation_scores(spark, [3.0] * n_rows) == pytest.approx(
        [0.5] * n_rows
    )


def test_one_split_isolates_single_outlier(spark):
    inlier, outlier = (
        2 ** -(length / expected_path_length(100))
        for length in (1 + expected_path_length(99), 1)
    )
    assert compute_isolation_scores(spark, [0.0] * 99 + [1.0]) == pytest.approx(
        [inlier] * 99 + [outlier]
    )


def test_empty_input_raises_value_error(spark):
    with pytest.raises(ValueError, match="at least one row"):
        compute_isolation_scores(spark, [])


@pytest.mark.parametrize("n_rows", [700, 30_000])
def test_trees_have_depth_eight_and_are_independent_of_partitioning(spark, n_rows):
    features = pd.DataFrame(
        np.random.default_rng(8).normal(size=(n_rows, 2)), columns=["x", "y"]
    ).assign(flat=1.0)
    df = spark.createDataFrame(features.rename_axis("txn_id").reset_index())
    baseline, repartitioned, reseeded = (
        IsolationForest.fit(
            df.repartition(n_partitions),
            list(features),
            IsolationSettings(trees=30),
            seed,
        )
        for n_partitions, seed in ((1, 42), (7, 42), (7, 43))
    )
    assert len({tree.cut[0] for tree in (*baseline.trees, *reseeded.trees)}) == 60
    assert baseline.to_frame(spark).collect() == repartitioned.to_frame(spark).collect()
    for tree in baseline.trees:
        nodes_by_depth = [{0}]
        for _ in range(9):
            nodes_by_depth.append(
                {
                    child
                    for node in nodes_by_depth[-1]
                    for child in tree.children[2 * node : 2 * node + 2]
                }
            )
        assert nodes_by_depth[7] != nodes_by_depth[8] == nodes_by_depth[9] and set(
            tree.axis
        ) == {0, 1}


def test_job_ranks_anomalies_first_and_saved_model_reproduces_scores(
    spark, medium_dir, tmp_path
):
    scored_df = isolation_forest(spark, medium_dir, tmp_path)
    results = ResultFolder(spark, tmp_path)
    rows = to_pandas(scored_df, "txn_id")
    labelled = rows.dropna()
    assert rows.score.between(0, 1, "right").all() and rows.is_anomaly.isna().any()
    assert list(rows.flag) == list(rows.score > rows.score.quantile(0.99))
    assert average_precision(labelled.is_anomaly, labelled.score) >= 0.35
    assert auroc(labelled.is_anomaly, labelled.score) >= 0.82
    assert results.read("isolation_summary").first().n_positive == rows.flag.sum()

    saved_model = IsolationForest.from_frame(results.read("isolation"))
    rescored_df = select_complete_rows(
        read_labelled_transactions(spark, medium_dir)
    ).select("txn_id", saved_model.score().alias("score"))
    assert_same_rows(rescored_df, scored_df.select("txn_id", "score"))
