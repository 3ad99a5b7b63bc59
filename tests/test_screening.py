import datetime
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from ledgersift.functions import detectors, features
from ledgersift.functions.detectors import DetectorSettings
from ledgersift.operators.histograms import histogram
from ledgersift.operators.planting import AnomalyProfile, inject_synthetic_anomalies
from ledgersift.operators.profile import (
    boxplot_stats,
    correlation_matrix,
    describe_timestamps,
)
from ledgersift.operators.screening import Baseline, screen_point_in_time, sigma_clip
from ledgersift.plans import screening
from ledgersift.sources.results import ResultFolder
from ledgersift.sources.tables import read_labelled_transactions
from ledgersift.workspace import create_small_dataframe
from tests.support import assert_same_rows, to_pandas


def evaluate_expression(spark, expression, schema, rows):
    return [
        row[0]
        for row in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_night_and_weekend_boundaries_are_inclusive(spark):
    assert evaluate_expression(
        spark, features.is_night(), "hour int", [[6], [7], [21], [22], [24], [None]]
    ) == [1, 0, 0, 1, 1, 0]
    assert evaluate_expression(
        spark, features.is_weekend(), "day_of_week int", [[4], [5], [None]]
    ) == [0, 1, 0]


def test_log_amount_is_null_when_not_finite(spark):
    amounts = [[math.e - 1], [0.0], [-1.0], [-2.0], [math.nan], [math.inf], [None]]
    assert evaluate_expression(
        spark, features.log_amount(), "amount double", amounts
    ) == [pytest.approx(1), 0, *[None] * 5]


def test_detector_limits_are_exclusive_and_score_thresholds_inclusive(spark):
    assert evaluate_expression(
        spark, detectors.zscore_detector("z"), "z double", [[2.5], [-2.51], [None]]
    ) == [0, 1, 0]
    iqr_flag = detectors.iqr_detector("x", lit(2.0), lit(3.0))
    assert evaluate_expression(
        spark, iqr_flag, "x double", [[0.0], [-0.01], [5.0], [5.01]]
    ) == [0, 1, 0, 1]
    assert evaluate_expression(
        spark, detectors.apply_threshold("s", 0.3), "s double", [[0.3], [0.29], [None]]
    ) == [1, 0, 0]


def test_null_input_disables_only_dependent_rule(spark):
    rows = [
        (3.0, 1, 12, 10),
        (-3.1, None, None, None),
        (None, 1, 23, None),
        (None, None, 23, 11),
        (None,) * 4,
    ]
    schema = "z double, country_risk int, hour int, sessions_today int"
    assert evaluate_expression(
        spark, detectors.multirule_detector("z"), schema, rows
    ) == [0, 1, 1, 1, 0]


def test_constant_amounts_have_no_zscore_and_no_outliers(spark, awkward_dir):
    transactions = read_labelled_transactions(spark, awkward_dir).withColumn(
        "amount", lit(19.99)
    )
    screened = (
        Baseline.fit(transactions)
        .screen(transactions)
        .select("amount_zscore", "pred_zscore", "pred_iqr")
    )
    assert screened.distinct().collect() == [(None, 0, 0)]
    assert screen_point_in_time(transactions).select(
        "amount_zscore"
    ).distinct().collect() == [(None,)]
    valid_correlations = correlation_matrix(transactions, ["amount", "hour"]).dropna()
    assert valid_correlations.select("col_a", "col_b").collect() == [("hour", "hour")]


def test_boxplot_and_histogram_match_known_values(spark):
    rows = (
        [("box", x) for x in (1.0, 2.0, 3.0, 10.0)]
        + [("even", float(x)) for x in range(5)]
        + [("flat", 1.0)] * 2
    )
    df = create_small_dataframe(spark, rows, "name string, x double")
    # The largest value within the upper fence (3) is below Q3, so the upper whisker is clamped to Q3.
    assert boxplot_stats(df, "x", ["name"]).where("name = 'box'").first()[1:] == (
        4,
        1.75,
        2.5,
        4.75,
        1,
        4.75,
        0,
        1,
    )
    assert sorted(histogram(df.where("name != 'box'"), "x", ["name"], 2).collect()) == [
        ("even", 0, 0.0, 2.0, 2, 0.2),
        ("even", 1, 2.0, 4.0, 3, 0.3),
        ("flat", 0, 0.5, 1.0, 0, 0.0),
        ("flat", 1, 1.0, 1.5, 2, 2.0),
    ]


def test_screening_writes_reports_and_applies_settings(spark, small_dir, tmp_path):
    screening.statistical_screening(spark, small_dir, tmp_path)
    screened = screening.statistical_screening(
        spark, small_dir, tmp_path, DetectorSettings(zscore_threshold=1.0)
    )
    results = ResultFolder(spark, tmp_path)
    assert screened.where(
        coalesce(F.abs("amount_zscore") > 1, lit(False)) != (col("pred_zscore") == 1)
    ).isEmpty()
    assert results.read("baseline").first().mu == pytest.approx(
        screened.agg(avg("log_amount")).first()[0]
    )
    assert (
        results.read("confusion").count(),
        results.read("detector_reports").count(),
    ) == (12, 15)


def compute_expected_sigma_clip(values):
    history = []
    while True:
        mu = values.mean() if len(values) else None
        sigma = values.std(ddof=1) if len(values) > 1 else None
        inliers = values if sigma is None else values[np.abs(values - mu) <= 3 * sigma]
        history.append(
            (len(history) + 1, len(values), mu, sigma, len(values) - len(inliers))
        )
        if len(inliers) == len(values):
            return pa.table(
                list(zip(*history)),
                ["round_no", "n_values", "mu", "sigma", "n_removed"],
            )
        values = inliers


@pytest.mark.parametrize(
    "values",
    [
        np.random.default_rng(3).standard_cauchy(3000),
        np.r_[np.zeros(50), 4.0 ** np.arange(9)],
        np.ones(1),
        np.ones(0),
    ],
    ids=["heavy tails", "shrinks to a constant", "one value", "no value"],
)
def test_sigma_clip_matches_numpy_reference(spark, values):
    df = create_small_dataframe(
        spark, [[value] for value in (*values, None)], "x double"
    )
    assert_same_rows(sigma_clip(df, col("x")), compute_expected_sigma_clip(values))


def test_sigma_clipped_baseline_handles_edge_case_amounts(spark, awkward_dir):
    values = (
        to_pandas(screening.log_amount(spark, awkward_dir), "txn_id")
        .log_amount.dropna()
        .to_numpy()
    )
    assert_same_rows(
        screening.sigma_clipped_baseline(spark, awkward_dir),
        compute_expected_sigma_clip(values),
    )


def test_daily_alerts_overwrite_only_requested_partitions(spark, awkward_dir, tmp_path):
    expected = screening.write_daily_alerts(spark, awkward_dir, tmp_path).toArrow()
    day = datetime.date(2024, 3, 5)
    empty_day = datetime.date(2020, 1, 1)
    day_file = next((tmp_path / "alerts" / f"alert_date={day}").glob("*.parquet"))
    other_partition_files = set(tmp_path.glob("alerts/*/*.parquet")) - set(
        day_file.parent.iterdir()
    )
    for stale_file in (
        day_file.with_name("doubled.parquet"),
        tmp_path / f"alerts/alert_date={empty_day}/old.parquet",
    ):
        stale_file.parent.mkdir(exist_ok=True)
        stale_file.write_bytes(day_file.read_bytes())

    assert_same_rows(
        screening.write_daily_alerts(
            spark, awkward_dir, tmp_path, days=[day, empty_day]
        ),
        expected,
    )
    assert all(path.exists() for path in other_partition_files)
    assert_same_rows(
        screening.write_daily_alerts(spark, awkward_dir, tmp_path), expected
    )


def test_injected_anomalies_match_profile_distributions(spark, medium_dir):
    transactions = read_labelled_transactions(spark, medium_dir)
    augmented_df = inject_synthetic_anomalies(
        transactions, AnomalyProfile(normals_per_anomaly=1)
    )
    injected = to_pandas(augmented_df.where("is_anomaly = 1"), "txn_id")
    distributions = {
        "hour": dict.fromkeys((0, 1, 2, 3, 4, 22, 23), 1 / 7),
        "num_items": dict.fromkeys((1, 99, 100), 1 / 3),
        "sessions_today": dict.fromkeys((1, 15, 20, 25), 1 / 4),
        "day_of_week": {**dict.fromkeys(range(5), 0.1), 5: 0.25, 6: 0.25},
        "country_risk": {0: 0.4, 1: 0.6},
    }
    for column, expected in distributions.items():
        assert injected[column].value_counts(normalize=True).to_dict() == pytest.approx(
            expected, abs=0.012
        )
    small_amounts = injected.amount[injected.amount <= 5]
    large_log_amounts = np.log(injected.amount[injected.amount > 5])
    stats = (
        len(small_amounts) / len(injected),
        small_amounts.mean(),
        large_log_amounts.mean(),
        large_log_amounts.std(),
    )
    assert stats == pytest.approx((0.5, 2.5, 8, 0.8), abs=0.04)
    assert (
        np.abs(injected[[*distributions, "amount"]].corr() - np.eye(6)).to_numpy().max()
        < 0.03
    )
    min_ts, max_ts = transactions.agg(F.min("ts"), F.max("ts")).first()
    assert set(injected.ts) == set(
        pd.date_range(pd.Timestamp(min_ts).floor("h"), max_ts, freq="h")
    )


def test_anomaly_injection_depends_on_seed_not_partitioning(spark, awkward_dir):
    transactions = read_labelled_transactions(spark, awkward_dir)
    augmented_df = screening.inject_anomalies(spark, awkward_dir)
    normal_df = transactions.where("is_anomaly = 0").select(*augmented_df.columns)
    max_id = transactions.agg(F.max("txn_id")).first()[0]
    assert_same_rows(augmented_df.where("is_anomaly = 0"), normal_df)
    injected_ids = sorted(
        row.txn_id for row in augmented_df.where("is_anomaly = 1").collect()
    )
    assert injected_ids == list(range(max_id + 1, max_id + 1 + normal_df.count() // 99))
    assert_same_rows(
        augmented_df, inject_synthetic_anomalies(transactions.repartition(7))
    )
    assert not augmented_df.exceptAll(
        inject_synthetic_anomalies(transactions, seed=1)
    ).isEmpty()


def test_backtest_counts_match_pandas_reference(spark, medium_dir):
    pdf = to_pandas(screening.inject_anomalies(spark, medium_dir), "txn_id")
    x = np.log1p(pdf.amount.where(pdf.amount > -1))
    z, (q1, q3) = ((x - x.mean()) / x.std()).abs(), x.quantile([0.25, 0.75])
    is_not_night = pdf.hour.between(7, 21) | pdf.hour.isna()
    flags = {
        "zscore": z.gt(2.5),
        "iqr": (x - (q1 + q3) / 2).abs().gt(2.5 * (q3 - q1)),
        "rules": z.gt(3)
        | pdf.sessions_today.gt(10)
        | (pdf.country_risk.eq(1) & ~is_not_night),
    }
    actual = {
        row.detector: row
        for row in screening.detector_backtest(spark, medium_dir).collect()
    }
    for detector, flagged in flags.items():
        tp = pdf.is_anomaly[flagged].sum()
        n_injected = pdf.is_anomaly.sum()
        counts = (len(pdf) - n_injected, n_injected, tp, flagged.sum() - tp)
        assert actual[detector][1:] == pytest.approx(
            (*counts, tp / flagged.sum(), tp / n_injected)
        )
    assert actual["rules"].recall >= 0.8


@pytest.mark.parametrize(
    "start",
    ["0001-01-01", "1969-12-31 23:59:59.999990", "2024-03-10 02:30", "9999-12-01"],
)
def test_describe_timestamps_preserves_microsecond_precision_in_any_year(spark, start):
    def make_timestamps(*offsets_us):
        return [
            datetime.datetime.fromisoformat(start) + datetime.timedelta(microseconds=n)
            for n in offsets_us
        ]

    df = create_small_dataframe(
        spark, zip(make_timestamps(0, 1, 4, 4, 9, 11)), "ts timestamp_ntz"
    ).repartition(3)
    assert list(describe_timestamps(df).toArrow().to_pylist()[0].values()) == [
        6,
        *make_timestamps(4, 0, 1, 4, 7, 11),
    ]


def test_describe_timestamps_handles_empty_input(spark):
    assert describe_timestamps(
        create_small_dataframe(spark, [], "ts timestamp_ntz")
    ).collect() == [(0, *[None] * 6)]


def test_explicit_setting_overrides_tuned_value_in_alerts_and_reports(
    spark, awkward_dir, tmp_path
):
    tuned = screening.tuned_screening_run(spark, awkward_dir, tmp_path).first()
    alerts = to_pandas(
        screening.tuned_screening_run(spark, awkward_dir, tmp_path, z_threshold=0.75),
        "txn_id",
    )
    assert set(zip(alerts.z_threshold, alerts.iqr_multiplier)) == {
        (0.75, tuned.iqr_multiplier)
    }
    assert alerts.txn_id.is_unique and list(alerts.pred_zscore) == list(
        alerts.amount_zscore.abs() > 0.75
    )
    expected = screening.confusion_matrix(
        spark, awkward_dir, DetectorSettings(0.75, tuned.iqr_multiplier)
    )
    assert_same_rows(ResultFolder(spark, tmp_path).read("confusion"), expected)
