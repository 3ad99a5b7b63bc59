"""Check jobs on small synthetic ledgers against hand-computed results, independently of the reference SQL."""

import datetime
import math

import pytest

from ledgersift.plans import monitoring, profiling, screening
from ledgersift.sources.schemas import LEDGER
from tests.support import write_table

START = datetime.datetime(2024, 1, 1)
DEFAULT_TRANSACTION = {
    "ts": START,
    "merchant_id": 1,
    "amount": 0.0,
    "hour": 12,
    "country_risk": 0,
    "sessions_today": 1,
}


def write_ledger(output_dir, rows):
    records = [
        {"txn_id": txn_id, "is_anomaly": 0, **DEFAULT_TRANSACTION, **row}
        for txn_id, row in enumerate(rows)
    ]
    write_table(output_dir / "txn_history.parquet", LEDGER, records)
    return str(output_dir)


@pytest.fixture
def one_large_amount(tmp_path):
    """Write a ledger with 15 equal amounts (z = -1/4) and one outlier (z = 15/4), so the IQR is zero."""
    overrides = [
        {"amount": 500.0, "sessions_today": 11, "is_anomaly": 1},
        {"country_risk": 1, "hour": 6, "is_anomaly": 1},
        {"sessions_today": 11},
        {"sessions_today": 11, "is_anomaly": None},
        {"sessions_today": 10, "country_risk": 1, "hour": 7, "is_anomaly": 1},
    ]
    return write_ledger(tmp_path, [*overrides, *[{}] * 11])


def test_threshold_grid(spark, one_large_amount):
    grid = {
        row[:2]: row[2:]
        for row in screening.detector_threshold_grid(spark, one_large_amount).collect()
    }
    assert grid.pop(("zscore", 4.0)) == (0, 0, 0, 3, 0, 0, 0)
    assert list(grid.values()) == [(1, 1, 0, 2, 1, 1 / 3, 1 / 2)] * 13


def test_detector_overlap(spark, one_large_amount):
    rows = screening.detector_overlap(spark, one_large_amount).collect()
    nonempty_groups = {row[:3]: row[3:] for row in rows if row.n_rows}
    assert len(rows) == 8 and nonempty_groups == {
        (1, 1, 1): (1, 1, 0),
        (0, 0, 1): (3, 1, 1),
        (0, 0, 0): (12, 1, 11),
    }


def test_rule_attribution(spark, one_large_amount):
    assert sorted(screening.rule_attribution(spark, one_large_amount).collect()) == [
        ("extreme_amount", 1, 1, 0, 0, 0, 1.0),
        ("many_sessions", 3, 1, 1, 2, 0, 0.5),
        ("risky_night", 1, 1, 0, 1, 1, 1.0),
    ]


def test_merchant_amount_profile(spark, tmp_path):
    """The IQR outlier bounds for amounts 1, 2, 3, 4 and 15 are -1 and 7."""
    rows = [
        {"amount": amount, "is_anomaly": int(amount > 3)}
        for amount in (1.0, 2.0, 3.0, 4.0, 15.0, math.nan)
    ]
    profile_df = profiling.merchant_amount_profile(
        spark, write_ledger(tmp_path, [*rows, {"merchant_id": None}])
    )
    assert {row[0]: row[1:] for row in profile_df.collect()} == {
        1: pytest.approx((6, 5, 5, math.sqrt(130 / 4), 1, 2, 3, 4, 15, 1, 1, 100)),
        None: (1, 1, 0, None, 0, 0, 0, 0, 0, 0, 0, None),
    }


def test_spike_hour_transactions(spark, tmp_path):
    """Sixty training hours alternating between 1 and 3 transactions give an upper bound just under 4."""
    volumes = [1, 3] * 30 + [3, 4, *[1] * 46]
    rows = [
        {"ts": START + datetime.timedelta(hours=hour), "sessions_today": 8 + i}
        for hour, volume in enumerate(volumes)
        for i in range(volume)
    ]
    actual = sorted(
        monitoring.spike_hour_transactions(
            spark, write_ledger(tmp_path, rows)
        ).collect()
    )
    spike = (1, START + datetime.timedelta(hours=61), 4, pytest.approx(3.959964))
    assert actual == [
        (123, *spike, 0),
        (124, *spike, 0),
        (125, *spike, 0),
        (126, *spike, 1),
    ]
