"""Inject synthetic anomalies into a user's own transactions to build labelled datasets for back-testing detectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from ledgersift.functions.clock import epoch_hour, from_epoch_hour
from ledgersift.functions.draws import DEFAULT_SEED, SeededRandom
from ledgersift.functions.features import LABEL, is_normal
from ledgersift.functions.numeric import as_flag


@dataclass(frozen=True)
class AnomalyProfile:
    """Distributions for synthetic anomalies: extreme amounts at night, often in bulk and from high-risk countries."""

    normals_per_anomaly: int = 99
    huge_amount_share: float = 0.5
    huge_amount_log_mean: float = 8.0
    huge_amount_log_deviation: float = 0.8
    tiny_amount_range: tuple[float, float] = (0.01, 5.0)
    hours: tuple[int, ...] = (0, 1, 2, 3, 4, 22, 23)
    item_counts: tuple[int, ...] = (1, 99, 100)
    weekday_odds: tuple[float, ...] = (0.1, 0.1, 0.1, 0.1, 0.1, 0.25, 0.25)
    risky_country_share: float = 0.6
    session_counts: tuple[int, ...] = (1, 15, 20, 25)

    def columns(self, rng: SeededRandom) -> dict[str, Column]:
        """Build expressions that independently sample each feature of a synthetic anomaly."""
        large_amount = rng.log_normal(
            "huge amount", self.huge_amount_log_mean, self.huge_amount_log_deviation
        )
        small_amount = rng.uniform("tiny amount", *self.tiny_amount_range)
        return {
            "amount": when(
                rng.uniform("amount") < self.huge_amount_share, large_amount
            ).otherwise(small_amount),
            "hour": rng.choice("hour", self.hours),
            "num_items": rng.choice("items", self.item_counts),
            "day_of_week": rng.choice("weekday", range(7), self.weekday_odds),
            "country_risk": as_flag(rng.uniform("country") < self.risky_country_share),
            "sessions_today": rng.choice("sessions", self.session_counts),
        }


DEFAULT_PROFILE = AnomalyProfile()


def union_with_labels(
    normal_df: DataFrame, anomaly_df: DataFrame, label: str = LABEL
) -> DataFrame:
    """Union normal rows (label 0) and anomalous rows (label 1) on their common columns, keeping duplicates."""
    columns = [
        name
        for name in normal_df.columns
        if name in anomaly_df.columns and name != label
    ]
    return normal_df.select(*columns, lit(0).alias(label)).unionByName(
        anomaly_df.select(*columns, lit(1).alias(label))
    )


def inject_synthetic_anomalies(
    ledger_df: DataFrame,
    profile: AnomalyProfile = DEFAULT_PROFILE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the ledger's normal transactions plus synthetic anomalies sampled from ``profile``.

    Synthetic rows get ids above the ledger's maximum and random whole-hour timestamps within its time range.
    """
    n_normal, max_id, first_hour, last_hour = (
        ledger_df.agg(
            count_if(is_normal()),
            F.max("txn_id"),
            epoch_hour(F.min("ts")),
            epoch_hour(F.max("ts")),
        )
        .fillna(0)
        .first()
    )
    rng = SeededRandom(seed)
    ids_df = ledger_df.sparkSession.range(n_normal // profile.normals_per_anomaly)
    synthetic_df = ids_df.select((col("id") + max_id + 1).alias("txn_id")).withColumns(
        {
            "ts": from_epoch_hour(
                first_hour + rng.below("time", last_hour - first_hour + 1)
            ),
            **profile.columns(rng),
        }
    )
    return union_with_labels(ledger_df.where(is_normal()), synthetic_df)
