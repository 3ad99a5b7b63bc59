import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.operators.sampling import (
    allocate_holdout_counts,
    shuffle,
    stratified_split,
    time_split,
)
from ledgersift.plans import preparation
from ledgersift.sources.results import ResultFolder
from ledgersift.sources.tables import read_labelled_transactions
from ledgersift.workspace import create_small_dataframe
from tests.support import assert_same_rows, to_pandas


@settings(database=None)
@given(st.integers(0, 10**13), st.integers(1, 10**11))
def test_holdout_counts_are_allocated_by_largest_remainder(n_normals, n_anomalies):
    total = n_normals + n_anomalies
    holdout_counts = allocate_holdout_counts((n_normals, n_anomalies))
    assert sum(holdout_counts) == -(-total // 5)
    for holdout_count, class_size in zip(holdout_counts, (n_normals, n_anomalies)):
        assert abs(
            holdout_count - Fraction(sum(holdout_counts) * class_size, total)
        ) <= Fraction(1, 2)


def test_stratified_split_has_exact_class_counts_and_is_uniform_over_time_and_ids(
    spark, medium_dir
):
    timestamps = read_labelled_transactions(spark, medium_dir).select("txn_id", "ts")
    pdf = to_pandas(
        preparation.stratified_split(spark, medium_dir).join(timestamps, "txn_id"),
        "txn_id",
    )
    is_test = pdf.split == "test"
    assert tuple(is_test.groupby(pdf.is_anomaly).sum()) == allocate_holdout_counts(
        tuple(pdf.groupby("is_anomaly").size())
    )
    for column in ("txn_id", "ts"):
        test_fractions = is_test.groupby(pd.qcut(pdf[column], 10, labels=False)).mean()
        assert np.abs(test_fractions - 0.2).max() < 4 * math.sqrt(
            0.16 / (len(pdf) / 10)
        )


@pytest.mark.parametrize("operator", [stratified_split, shuffle])
def test_sampling_depends_on_seed_not_partitioning(spark, awkward_dir, operator):
    df = read_labelled_transactions(spark, awkward_dir).select("txn_id", "is_anomaly")
    baseline_df = operator(df)
    assert_same_rows(baseline_df, operator(df.repartition(7)))
    assert baseline_df.exceptAll(operator(df, seed=7)).count() > 100


@pytest.mark.parametrize(
    ("labels", "held_out"),
    [([], []), ([None, 2], []), ([1], [1]), ([0] * 9 + [1], [0, 0])],
)
def test_stratified_split_handles_empty_and_small_inputs(spark, labels, held_out):
    split = stratified_split(
        create_small_dataframe(
            spark, enumerate(labels), "txn_id bigint, is_anomaly int"
        )
    ).collect()
    assert len(split) == sum(label in (0, 1) for label in labels)
    assert [row.is_anomaly for row in split if row.split == "test"] == held_out


def test_shuffle_is_a_permutation_uncorrelated_with_ids(spark, as_if_large, medium_dir):
    row_indices = to_pandas(
        preparation.seeded_shuffle(spark, medium_dir), "txn_id"
    ).row_index
    assert sorted(row_indices) == list(
        range(read_labelled_transactions(spark, medium_dir).count())
    )
    assert abs(np.corrcoef(row_indices, row_indices.index)[0, 1]) < 4 / math.sqrt(
        len(row_indices)
    )


def test_time_split_holds_out_latest_20_percent(spark, awkward_dir):
    transactions = (
        read_labelled_transactions(spark, awkward_dir)
        .select("txn_id", "ts")
        .where("txn_id != 0")
    )
    pdf = to_pandas(time_split(transactions), "ts", "txn_id")
    n_test = math.ceil(len(pdf) / 5)
    assert list(pdf.split) == ["train"] * (len(pdf) - n_test) + ["test"] * n_test


def test_every_transaction_is_either_valid_or_quarantined(spark, awkward_dir, tmp_path):
    valid_df = preparation.select_features(spark, awkward_dir, tmp_path)
    results = ResultFolder(spark, tmp_path)
    quarantined_df = results.read("unusable_rows").select("txn_id")
    assert_same_rows(
        valid_df.select("txn_id").union(quarantined_df),
        read_labelled_transactions(spark, awkward_dir).select("txn_id"),
    )
    counts = dict(results.read("unusable_counts").collect())
    assert (
        set(counts) == {"incomplete", "unlabelled"}
        and sum(counts.values()) == quarantined_df.count()
    )
