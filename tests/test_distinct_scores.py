"""Duplicate scores are removed within the shuffle that joins them to the ledger."""

import math

import pytest
from pyspark.sql.functions import col, lit, when

from ledgersift.operators.joins import ROWS_OF_A_HOT_VALUE, find_hot_keys
from ledgersift.operators.scores import deduplicate_scores
from ledgersift.plans import scoring
from ledgersift.workspace import create_small_dataframe
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def odd_scores(spark):
    # Synthetic scores covering exact duplicates, conflicting duplicates, null keys and null or non-finite values.
    scores = [0.2, 0.7, 0.7, None, math.nan, math.inf]
    rows = [
        (txn_id, scorer, score)
        for txn_id in (1, 2, None)
        for scorer in ("a", "A ", None)
        for score in scores
    ]
    rows += [(3, "a", math.nan), (4, "a", -1.0)]
    return create_small_dataframe(
        spark, rows, "txn_id bigint, scorer string, score double"
    )


def test_scores_are_shuffled_and_sorted_once_before_join(
    spark, as_if_large, awkward_dir, stored_plans
):
    scoring.merchant_ranking_quality(spark, awkward_dir)
    join_subplan = stored_plans[0].partition("SortMergeJoin")[2]
    assert join_subplan.count("Exchange") == join_subplan.count("Sort [") == 2
    assert "Aggregate" not in join_subplan


@pytest.mark.parametrize("by_txn", [False, True])
def test_keeps_max_finite_score_per_transaction_and_scorer(odd_scores, by_txn):
    actual = deduplicate_scores(odd_scores, by_txn).collect()
    expected = {
        (txn_id, scorer, 0.7) for txn_id in (1, 2, None) for scorer in ("a", "A ", None)
    } | {(4, "a", -1.0)}
    assert len(actual) == len(expected) and set(actual) == expected
    assert deduplicate_scores(odd_scores.limit(0), by_txn).collect() == []


def test_hot_key_duplicates_are_partially_aggregated_before_shuffle(spark, odd_scores):
    txn_id = when(col("id") % 5 > 0, 1).otherwise(col("id") % 1000)
    skewed_df = odd_scores.union(
        spark.range(4 * ROWS_OF_A_HOT_VALUE).select(txn_id, lit("a"), lit(0.5))
    )
    assert find_hot_keys(skewed_df, "txn_id") == [1]
    deduplicated_df = deduplicate_scores(skewed_df, by_txn=True)
    assert "partial_max" in get_physical_plan(deduplicated_df).rpartition("Exchange")[2]
    assert_same_rows(deduplicated_df, deduplicate_scores(skewed_df))
