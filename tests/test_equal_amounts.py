"""Constant amounts have zero variance, even when partial aggregates are merged across multiple files."""

import pytest
from pyspark.sql.functions import expr

from ledgersift.plans import monitoring, profiling, screening
from ledgersift.sources.tables import table_path
from tests.support import assert_same_rows


def write_with_synthetic_amounts(spark, source_dir, output_dir, amount_expr):
    """Copy the ledger and feed into four files each, replacing amounts with the SQL expression ``amount_expr``."""
    for name in ("txn_history", "txn_feed"):
        df = spark.read.parquet(table_path(source_dir, name)).withColumn(
            "amount", expr(amount_expr).cast("double")
        )
        df.repartition(4).write.parquet(table_path(output_dir, name))
    return str(output_dir)


@pytest.fixture(scope="module", params=["39.99", "14.99"])
def one_price_dir(spark, medium_dir, tmp_path_factory, request):
    return write_with_synthetic_amounts(
        spark, medium_dir, tmp_path_factory.mktemp("one_price"), request.param
    )


def test_individual_detectors_match_full_screening(spark, one_price_dir):
    screened_df = screening.statistical_screening(spark, one_price_dir)
    assert screened_df.select("amount_zscore", "pred_zscore").distinct().collect() == [
        (None, 0)
    ]
    for job, column in (
        (screening.amount_zscore, "amount_zscore"),
        (screening.zscore_detector, "pred_zscore"),
        (screening.multirule_detector, "pred_rules"),
    ):
        assert_same_rows(
            job(spark, one_price_dir).select("txn_id", column),
            screened_df.select("txn_id", column),
        )
    spike_txns_df = monitoring.spike_hour_transactions(spark, one_price_dir).select(
        "txn_id", "pred_rules"
    )
    assert spike_txns_df.exceptAll(screened_df.select("txn_id", "pred_rules")).isEmpty()


def test_constant_amounts_yield_no_outliers_and_null_correlations(spark, one_price_dir):
    assert (
        screening.rule_attribution(spark, one_price_dir)
        .where("rule_name = 'extreme_amount'")
        .first()
        .n_hits
        == 0
    )
    assert screening.sigma_clipped_baseline(spark, one_price_dir).select(
        "sigma", "n_removed"
    ).collect() == [(0, 0)]
    amount_corr_df = profiling.correlation_matrix(spark, one_price_dir).where(
        "'amount' IN (col_a, col_b)"
    )
    assert [row.correlation for row in amount_corr_df.collect()] == [None] * 11
