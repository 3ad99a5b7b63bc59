"""Check the physical plan properties that performance at scale depends on."""

import re

from pyspark.sql.functions import spark_partition_id

from ledgersift.operators import ranking, sampling
from ledgersift.plans import (
    ingestion,
    monitoring,
    preparation,
    scoring,
    screening,
    training,
)
from ledgersift.sources.tables import read_labelled_transactions
from tests.support import SMALL_ENSEMBLE_SETTINGS, get_physical_plan


def count_shuffles(plan):
    return len(re.findall(r"Exchange (?:hash|range)partitioning", plan))


def test_class_filter_is_pushed_down_to_scan(spark, small_dir):
    assert "EqualTo(is_anomaly,1)" in get_physical_plan(
        ingestion.filter_by_class(spark, small_dir)
    )


def test_screening_prunes_columns_and_avoids_shuffle(spark, small_dir):
    plan = get_physical_plan(screening.iqr_detector(spark, small_dir))
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<txn_id:bigint,amount:double>" in plan
    )


def test_stratified_split_and_merchant_screening_do_not_shuffle_ledger(
    spark, small_dir
):
    assert "Exchange" not in get_physical_plan(
        preparation.stratified_split(spark, small_dir)
    )
    assert (
        count_shuffles(
            get_physical_plan(screening.merchant_relative_screening(spark, small_dir))
        )
        == 0
    )


def test_review_queue_applies_window_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(scoring.daily_review_queue(spark, small_dir)),
    )


def test_time_series_steps_reuse_gap_filling_shuffle(spark, small_dir):
    for job in (
        monitoring.holdout_split,
        monitoring.baseline_volume_anomalies,
        monitoring.pacf,
    ):
        assert count_shuffles(get_physical_plan(job(spark, small_dir))) == 3


def test_each_series_is_tested_and_fitted_once_and_in_parallel(spark, small_dir):
    result_df = monitoring.volume_anomalies(spark, small_dir)
    assert (
        get_physical_plan(result_df.where("direction = 'spike'")).count(
            "ArrowEvalPython"
        )
        == 2
    )
    assert result_df.select(spark_partition_id()).distinct().count() > 1


def test_time_split_does_not_shuffle_ledger(spark, small_dir):
    plan = get_physical_plan(
        sampling.time_split(read_labelled_transactions(spark, small_dir))
    )
    assert "FileScan" in plan and "Exchange" not in plan


def test_scores_and_curve_points_are_each_shuffled_once_without_broadcasts(
    spark, as_if_large, stored_plans
):
    scores_df = spark.range(5000).selectExpr(
        "id % 3 AS model", "sqrt(id) AS score", "int(id % 100 = 0) AS is_anomaly"
    )
    points_df = ranking.condensed_points(scores_df, ["model"])
    assert (
        get_physical_plan(points_df).partition("MapInArrow")[2].count("Exchange") == 1
        and points_df.count() < 200
    )
    curve_df = ranking.roc_curve(ranking.sweep(points_df, ["model"]), ["model"])
    assert stored_plans[1].count("Exchange") == 1
    assert not any(
        "rangepartitioning" in plan
        for plan in (*stored_plans[1:], get_physical_plan(curve_df))
    )


def test_upserts_skip_per_id_counts_and_push_down_date_filter(
    spark, as_if_large, awkward_dir, stored_plans
):
    ingestion.merge_feed_into_history(spark, awkward_dir)
    ingestion.refresh_hourly_rollup(spark, awkward_dir)
    assert not any(
        re.search(r"keys=\[txn_id#\w+\], functions=\[count", plan)
        for plan in stored_plans
    )
    assert any("GreaterThanOrEqual(ts" in plan for plan in stored_plans)


def test_training_scans_ledger_once(spark, awkward_dir, stored_plans):
    result_df = training.random_forest(
        spark, awkward_dir, settings=SMALL_ENSEMBLE_SETTINGS
    )
    assert (
        sum(
            plan.count("FileScan")
            for plan in (*stored_plans, get_physical_plan(result_df))
        )
        == 1
    )
