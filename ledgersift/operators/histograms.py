"""Equal-width histograms over each group's value range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from ledgersift.operators.joins import join_materialized
from ledgersift.workspace import materialize


def histogram(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    bins: Column | int,
    summary_df: DataFrame | None = None,
) -> DataFrame:
    """Return a histogram per group as ``(keys..., bin_no, bin_start, bin_end, n_rows, density)``, including empty bins.

    ``bins`` may depend on the keys. Bins include their lower edge, and the last bin also includes the maximum.
    If a group has only one distinct value, its range is padded by 0.5 on each side. Nulls are ignored. Pass a
    precomputed ``summary_df`` for the same groups to avoid an extra scan for their ranges.
    """
    values_df = df.select(*keys, col(value_col).cast("double").alias("_value")).where(
        col("_value").isNotNull()
    )
    if summary_df is None:
        summary_df = values_df.groupBy(*keys).agg(
            F.min("_value").alias("lowest"),
            F.max("_value").alias("highest"),
            count("*").alias("n_values"),
        )
    padding = when(col("lowest") == col("highest"), 0.5).otherwise(0.0)
    ranges_df = materialize(
        summary_df.select(
            *keys,
            (col("lowest") - padding).alias("_low"),
            (col("highest") + padding).alias("_high"),
            col("n_values").alias("_total"),
            lit(bins).alias("_bins"),
        )
    )
    low = col("_low")
    span = col("_high") - col("_low")
    n_bins = col("_bins")
    bin_no = least(
        floor(try_divide(n_bins * (col("_value") - low), span)), n_bins - 1
    ).cast("int")
    binned_df = join_materialized(values_df, ranges_df, keys).select(
        *ranges_df.columns, bin_no.alias("bin_no"), lit(1).alias("n_rows")
    )
    all_bins_df = ranges_df.withColumn(
        "bin_no", explode(sequence(lit(0), n_bins - 1))
    ).withColumn("n_rows", lit(0))
    return (
        binned_df.unionByName(all_bins_df)
        .groupBy(*ranges_df.columns, "bin_no")
        .agg(F.sum("n_rows").alias("n_rows"))
        .select(
            *keys,
            "bin_no",
            (low + col("bin_no") * span / n_bins).alias("bin_start"),
            (low + (col("bin_no") + 1) * span / n_bins).alias("bin_end"),
            "n_rows",
            try_divide(col("n_rows"), span / n_bins * col("_total")).alias("density"),
        )
    )
