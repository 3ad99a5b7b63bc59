"""Holdout selection and scoring avoid unnecessary computation."""

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from ledgersift.functions.draws import SeededRandom
from ledgersift.functions.features import FEATURES
from ledgersift.operators import sampling
from ledgersift.operators.ensemble import Ensemble
from ledgersift.plans import training
from ledgersift.sources.results import ResultFolder
from tests.support import SMALL_ENSEMBLE_SETTINGS


class ScoringStarted(Exception):
    pass


@pytest.mark.parametrize("quotas", [(3600, 400), (0, 1), (18_000, 0)])
def test_stratified_sample_selects_lowest_random_keys_by_ranking_few_rows(
    spark, monkeypatch, quotas
):
    df = spark.range(20_000).selectExpr(
        "id AS txn_id", "int(id % 10 = 0) AS is_anomaly"
    )
    rand_key = SeededRandom().bits("split")
    ranked_dfs = []
    original_fn = sampling.order_statistics
    monkeypatch.setattr(
        sampling,
        "order_statistics",
        lambda *args: ranked_dfs.append(args[0]) or original_fn(*args),
    )
    rows = sorted(
        df.select(
            "is_anomaly",
            rand_key,
            sampling.stratified_sample_predicate(df, quotas, rand_key),
        ).collect()
    )
    expected = [
        rank < quota
        for quota, class_size in zip(quotas, (18_000, 2000))
        for rank in range(class_size)
    ]
    assert [is_sampled for _, _, is_sampled in rows] == expected
    assert ranked_dfs[0].count() < 50


def test_identical_holdout_rows_are_colocated_unless_skewed(
    spark, tmp_path, monkeypatch
):
    def intercept_scoring(_, df):
        raise ScoringStarted(df)

    # Synthetic transactions: half share one feature vector, and the rest are spread over 100 distinct vectors.
    ledger_df = spark.range(20_000, numPartitions=3).selectExpr(
        *(
            "id AS txn_id",
            "double(id % 2 * (id % 200)) AS amount",
            "int(id % 200 = 199) AS is_anomaly",
            "12 AS hour",
        ),
        *(
            "1 AS num_items",
            "1 AS day_of_week",
            "0 AS country_risk",
            "1 AS sessions_today",
        ),
    )
    monkeypatch.setattr(Ensemble, "score_features", intercept_scoring)
    with pytest.raises(ScoringStarted) as exc_info:
        training.train_stage(
            ledger_df, ResultFolder(spark, tmp_path), SMALL_ENSEMBLE_SETTINGS
        )
    by_partition = exc_info.value.args[0].groupBy(spark_partition_id().alias("task"))
    _, row_counts, distinct_counts = zip(
        *by_partition.agg(count("*"), count_distinct(*FEATURES)).collect()
    )
    assert (
        sum(row_counts) == 4000
        and max(row_counts) < 1000
        and sum(distinct_counts) <= 101 + len(row_counts)
    )
