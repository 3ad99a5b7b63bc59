"""Model input selection and feature standardisation fitted on the training rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_pop, when

from ledgersift.functions.features import (
    FEATURES,
    LABEL,
    derived_features,
    is_complete,
    is_labelled,
)
from ledgersift.functions.numeric import number
from ledgersift.functions.tabular import inline_rows
from ledgersift.workspace import create_small_dataframe


def select_complete_rows(transactions: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``txn_id``, the features and any ``extra_cols`` for rows whose features can all be computed."""
    return (
        transactions.where(is_complete())
        .withColumns(derived_features())
        .select("txn_id", *FEATURES, *extra_cols)
    )


def select_trainable_rows(ledger: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the complete, labelled rows that can be used for training."""
    return select_complete_rows(ledger.where(is_labelled()), LABEL, *extra_cols)


def unusable_rows(ledger: DataFrame) -> DataFrame:
    """Return the rows excluded from training, with ``reason`` 'incomplete' or, for complete rows, 'unlabelled'."""
    reason = when(is_complete(), "unlabelled").otherwise("incomplete")
    return ledger.where(~(is_complete() & is_labelled())).withColumn("reason", reason)


@dataclass(frozen=True)
class Scaler:
    """Standard scaler that stores each feature's mean and scale (population standard deviation, or 1 if constant)."""

    parameters: Mapping[str, tuple[float | None, float]]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
        """Compute the mean and scale of every feature in a single aggregation."""
        feature_stats = (
            {
                "feature": name,
                "mean": when(F.min(name) < F.max(name), avg(name)).otherwise(
                    F.min(name)
                ),
                "scale": when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(
                    1.0
                ),
            }
            for name in features
        )
        return cls.from_frame(train_df.select(inline_rows(feature_stats)))

    @classmethod
    def from_frame(cls, df: DataFrame) -> Scaler:
        """Load a scaler from a DataFrame with one row per feature."""
        return cls({row.feature: (row.mean, row.scale) for row in df.collect()})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the scaler's parameters as a DataFrame with one row per feature."""
        rows = [(name, *parameters) for name, parameters in self.parameters.items()]
        return create_small_dataframe(
            spark, rows, "feature string, mean double, scale double"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its standardised value."""
        return df.withColumns(
            {
                name: (col(name) - number(mean)) / scale
                for name, (mean, scale) in self.parameters.items()
            }
        )
