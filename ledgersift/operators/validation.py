"""Validate transactions against the value ranges that the detectors and models expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from ledgersift.functions.numeric import is_finite
from ledgersift.functions.tabular import inline_rows


def validation_rules() -> dict[str, Column]:
    """Return the predicate that each column's non-null values should satisfy."""
    return {
        "amount": is_finite("amount") & (col("amount") > 0),
        "hour": col("hour").between(0, 23),
        "num_items": col("num_items") >= 1,
        "day_of_week": col("day_of_week").between(0, 6),
        "country_risk": col("country_risk").isin(0, 1),
        "sessions_today": col("sessions_today") >= 1,
        "is_anomaly": col("is_anomaly").isin(0, 1),
    }


def validation_report(transactions: DataFrame) -> DataFrame:
    """Count the null, invalid and valid values of each input column that has a validation rule, in one scan."""
    report_rows = (
        {
            "column_name": name,
            "n_rows": count("*"),
            "n_null": count_if(col(name).isNull()),
            "n_invalid": count_if(~is_valid),
            "n_valid": count_if(is_valid),
        }
        for name, is_valid in validation_rules().items()
        if name in transactions.columns
    )
    return transactions.select(inline_rows(report_rows))
