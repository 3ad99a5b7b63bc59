"""Map a table from an external system to the transaction schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, hour, weekday

from ledgersift.functions.clock import calendar_date
from ledgersift.operators.joins import skew_safe_join
from ledgersift.sources.schemas import LEDGER, SchemaError
from ledgersift.sources.tables import with_finite_amount

REQUIRED_TARGETS = ("txn_id", "ts", "amount")


def time_feature_columns() -> dict[str, Column]:
    """Return expressions that derive ``hour`` and ``day_of_week`` (Monday = 0) from ``ts``."""
    return {"hour": hour("ts"), "day_of_week": weekday(calendar_date("ts"))}


def map_to_transactions(source_df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Convert each source row to a transaction. ``mapping`` maps target column names to source column names.

    Target columns in the ledger schema are cast to its types. Unless mapped, ``hour`` and ``day_of_week`` are derived
    from ``ts``. If ``buyer_id`` is mapped, ``sessions_today`` defaults to the buyer's row count for that date.
    """
    errors = [
        f"nothing is mapped to {target}"
        for target in REQUIRED_TARGETS
        if target not in mapping
    ]
    errors += [
        f"column {name} is missing"
        for name in mapping.values()
        if name not in source_df.columns
    ]
    if errors:
        raise SchemaError(
            f"The source cannot be mapped to transactions: {'; '.join(errors)}"
        )

    mapped_df = source_df.select(
        *(source_df[f"`{name}`"].alias(target) for target, name in mapping.items())
    )
    casts = {
        field.name: col(field.name).cast(field.dataType)
        for field in LEDGER.schema
        if field.name in mapping
    }
    derived_columns = {
        name: column
        for name, column in time_feature_columns().items()
        if name not in mapping
    }
    transactions_df = with_finite_amount(mapped_df.withColumns(casts)).withColumns(
        derived_columns
    )
    if "buyer_id" in mapping and "sessions_today" not in mapping:
        return _with_sessions(transactions_df)
    return transactions_df


def _with_sessions(transactions_df: DataFrame) -> DataFrame:
    """Add ``sessions_today``, the row count per buyer and date.

    Aggregates and joins back to avoid skew: a window would send all of a hot key's rows to a single task.
    """
    join_keys = ["buyer_id", "_date"]
    dated_df = transactions_df.withColumn("_date", calendar_date("ts"))
    sessions_df = (
        dated_df.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(count("*").cast("int").alias("sessions_today"))
    )
    return skew_safe_join(dated_df, sessions_df, join_keys).drop("_date")
