import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from ledgersift.operators import quantiles
from ledgersift.operators.quantiles import order_statistics, quantile_edges, summarize
from ledgersift.plans.profiling import approx_iqr_fences
from ledgersift.plans.scoring import approx_contamination_cutoff
from ledgersift.plans.screening_sql import LEDGER_WITH_FEATURES
from ledgersift.workspace import create_small_dataframe
from tests.support import assert_same_rows, query


def make_edge_case_groups() -> dict[str | None, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "skewed": rng.lognormal(5, 1.2, 6000),
        "mostly one value": np.r_[
            np.full(3000, 19.99), 19.99 + rng.normal(0, 1e-3, 2500)
        ],
        "narrow range": 1e9 + rng.normal(0, 1, 4000),
        "adjacent doubles": 1 + np.arange(500) * 2.0**-52,
        "both signs": np.r_[rng.normal(0, 1e-3, 900), 0.0, -0.0, 5e-324, -1e100, 1e100],
        "single": np.array([-4.0]),
        None: np.array([1.0, 2.0, 3.0, 10.0]),
    }


@pytest.mark.parametrize(
    ("sortable", "subcells"),
    [(quantiles.SORTABLE_VALUES, quantiles.SUBCELLS), (20, 16)],
)
def test_summary_is_exact_regardless_of_refinement_depth(
    spark, monkeypatch, sortable, subcells
):
    monkeypatch.setattr(quantiles, "SORTABLE_VALUES", sortable)
    monkeypatch.setattr(quantiles, "SUBCELLS", subcells)
    groups = make_edge_case_groups()
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        ("only null", None),
        (None, None),
    ]
    probabilities = {"first": 0.0, "q1": 0.25, "median": 0.5, "top": 0.99, "last": 1.0}
    df = create_small_dataframe(spark, rows, "name string, x double").repartition(7)

    actual = summarize(df, ["x"], ["name"], probabilities).collect()

    assert {row["name"] for row in actual} == set(groups)
    for row in actual:
        values = groups[row["name"]]
        assert (row.n_values, row.lowest, row.highest) == (
            len(values),
            values.min(),
            values.max(),
        )
        expected = np.quantile(values, list(probabilities.values()))
        assert [row[name] for name in probabilities] == pytest.approx(
            expected, rel=3e-16, abs=0
        )
        assert row.mu == pytest.approx(values.mean(), abs=1e-12 * np.abs(values).max())
        assert row.sigma == (
            pytest.approx(values.std(ddof=1), rel=1e-6) if len(values) > 1 else None
        )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e150, 1e150) | st.sampled_from([0.1, 0.1, 7.0]),
        min_size=1,
        max_size=40,
    ),
    st.floats(0, 1),
)
def test_arbitrary_quantiles_match_numpy(spark, values, probability):
    df = create_small_dataframe(spark, [[value] for value in values], "x double")
    actual = summarize(df, ["x"], quantiles={"q": probability}).first().q
    assert actual == pytest.approx(
        np.quantile(values, probability), abs=1e-14 * max(map(abs, values))
    )


def test_constant_column_has_exact_mean_and_zero_stddev(spark):
    row = summarize(spark.range(1001).select(lit(0.1).alias("x")), ["x"]).first()
    assert (row.mu, row.sigma, row.q1, row.q3) == (0.1, 0.0, 0.1, 0.1)


def test_order_statistics_preserve_bigint_precision(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SORTABLE_VALUES", 10)
    df = spark.range(300).select((col("id") + 2**62).alias("x"))
    row = order_statistics(
        df, ["x"], [], {"inside": "123", "before": "-1", "after": "n_values"}
    ).first()
    assert (row.inside, row.before, row.after) == (2**62 + 123, None, None)


def test_quantile_bins_are_balanced_and_independent_of_partitioning(spark):
    values = np.random.default_rng(2).normal(0, 1, 20_000)
    df = spark.createDataFrame(pd.DataFrame({"x": values}))
    edges = quantile_edges(df.repartition(7), ["x"], [], 16)
    assert_same_rows(edges, quantile_edges(df.coalesce(1), ["x"], [], 16))
    bin_counts, _ = np.histogram(
        values, [*sorted(row.edge for row in edges.collect()), np.inf]
    )
    assert bin_counts == pytest.approx([1250] * 16, rel=0.05)


def assert_near_rank(estimate, sorted_values, probability):
    rank = (len(sorted_values) - 1) * probability
    tolerance = 0.001 * len(sorted_values)
    lower = max(int(np.floor(rank - tolerance)), 0)
    upper = min(int(np.ceil(rank + tolerance)), len(sorted_values) - 1)
    assert sorted_values[lower] - 1e-12 <= estimate <= sorted_values[upper] + 1e-12


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_iqr_fences_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""WITH {LEDGER_WITH_FEATURES}
        SELECT if(grouping(merchant_id) = 1, 'all', 'merchant') AS scope, merchant_id, list_sort(list(log_amount)) AS x
        FROM featured WHERE log_amount IS NOT NULL GROUP BY ROLLUP (merchant_id)"""
    groups = {
        (row["scope"], row["merchant_id"]): row["x"]
        for row in query(data_dir, sql).to_pylist()
    }
    for row in approx_iqr_fences(spark, data_dir).collect():
        sorted_values = groups.pop((row.scope, row.merchant_id))
        assert row.n_values == len(sorted_values)
        for name, probability in quantiles.QUARTILES.items():
            assert_near_rank(row[name], sorted_values, probability)
        assert (row.lower_fence, row.upper_fence) == pytest.approx(
            (3 * row.q1 - 2 * row.q3, 3 * row.q3 - 2 * row.q1)
        )
    assert not groups


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_cutoffs_are_within_rank_tolerance_with_exact_counts(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    sql = """SELECT scorer, list_sort(list(score)) AS x
        FROM (SELECT DISTINCT * FROM risk_scores WHERE isfinite(score)) GROUP BY 1"""
    groups = {
        row["scorer"]: np.array(row["x"]) for row in query(data_dir, sql).to_pylist()
    }
    for row in approx_contamination_cutoff(spark, data_dir).collect():
        sorted_scores = groups.pop(row.scorer)
        assert_near_rank(row.cutoff, sorted_scores, 0.99)
        assert (row.n_scores, row.n_flagged) == (
            len(sorted_scores),
            (sorted_scores > row.cutoff).sum(),
        )
    assert not groups
