"""Build and transform hourly volume time series, with any number of series per DataFrame.

A series table has one row ``(keys..., hour_bucket, volume)`` for every hour of each series. Transactions are aggregated
by hour before any grouping by series, so a series' size depends only on its time span and high-volume merchants do not
cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from ledgersift.functions.clock import (
    add_hours,
    epoch_hour,
    from_epoch_hour,
    truncate_to_hour,
)
from ledgersift.functions.features import is_anomalous
from ledgersift.functions.numeric import as_flag, finite_or_null
from ledgersift.workspace import materialize

HOLDOUT_HOURS = 48
HEAD_HOURS = 300
CONTEXT_HOURS = 100

_HOURS_PER_CHUNK = 4096


def full_series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over all hours of each series."""
    return Window.partitionBy(*keys)


def ordered_series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over each series, ordered by hour."""
    return full_series_window(keys).orderBy("hour_bucket")


def hourly_totals(
    df: DataFrame, keys: Sequence[str], ts_col: str, *measures: Column
) -> DataFrame:
    """Aggregate ``measures`` by key and hourly bucket of ``ts_col``. Hours with no rows are omitted."""
    totals = df.groupBy(*keys, epoch_hour(ts_col).alias("hour_bucket")).agg(*measures)
    return totals.withColumn("hour_bucket", from_epoch_hour(col("hour_bucket")))


def volume_and_amount_aggregates() -> list[Column]:
    """Return the ``total_transactions`` and ``total_amount`` aggregate expressions, both over finite amounts."""
    amount = finite_or_null("amount")
    return [
        count(amount).alias("total_transactions"),
        coalesce(F.sum(amount), lit(0.0)).alias("total_amount"),
    ]


def hourly_rollup(transactions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the volume, total amount and ``anomaly_count`` for each hour with at least one transaction."""
    anomaly_count = count_if(is_anomalous()).alias("anomaly_count")
    return hourly_totals(
        transactions, keys, "ts", *volume_and_amount_aggregates(), anomaly_count
    )


def fill_gaps(hourly_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the missing hours between each series' first and last hour, with zero measures and ``is_filled`` set to 1.

    With keys, each row is exploded to cover the gap that follows it, which keeps the data partitioned by series for
    later steps. Gaps are exploded in chunks so that an outlier timestamp cannot produce an array too large for a row.
    """
    measure_cols = [
        name for name in hourly_df.columns if name not in (*keys, "hour_bucket")
    ]
    if not keys:
        return _fill_from_calendar(materialize(hourly_df), measure_cols)
    hour = epoch_hour("hour_bucket")
    chunk_end = least(col("_stretch") + (_HOURS_PER_CHUNK - 1), col("_silent"))
    is_filled = col("_offset") > 0
    return (
        hourly_df.withColumn(
            "_silent",
            coalesce(lead(hour).over(ordered_series_window(keys)) - hour - 1, lit(0)),
        )
        .withColumn(
            "_stretch", explode(sequence(lit(0), col("_silent"), lit(_HOURS_PER_CHUNK)))
        )
        .withColumn("_offset", explode(sequence(col("_stretch"), chunk_end)))
        .select(
            *keys,
            add_hours("hour_bucket", col("_offset")).alias("hour_bucket"),
            *(
                when(is_filled, 0).otherwise(col(name)).alias(name)
                for name in measure_cols
            ),
            as_flag(is_filled).alias("is_filled"),
        )
    )


def _fill_from_calendar(hourly_df: DataFrame, measure_cols: list[str]) -> DataFrame:
    """Fill gaps by joining to a generated range of hours, since a single series has no key to partition a window by."""
    first_hour, last_hour = hourly_df.agg(*_hour_bounds()).first()
    hours = (
        hourly_df.sparkSession.range(0)
        if first_hour is None
        else hourly_df.sparkSession.range(first_hour, last_hour + 1)
    )
    calendar_df = hours.select(from_epoch_hour(col("id")).alias("hour_bucket"))
    joined_df = calendar_df.join(
        hourly_df.withColumn("is_filled", lit(0)), "hour_bucket", "left"
    )
    return joined_df.fillna({**dict.fromkeys(measure_cols, 0), "is_filled": 1})


def _hour_bounds() -> list[Column]:
    return [F.min(epoch_hour("hour_bucket")), F.max(epoch_hour("hour_bucket"))]


def hourly_transaction_series(
    transactions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Build an hourly series counting transactions with a finite amount. Other rows only extend the time span."""
    hourly_counts = hourly_totals(
        transactions, keys, "ts", count(finite_or_null("amount")).alias("volume")
    )
    return fill_gaps(hourly_counts, keys).drop("is_filled")


def hourly_meter_series(
    readings: DataFrame, keys: Sequence[str], count_col: str = "txn_count"
) -> DataFrame:
    """Build an hourly series by summing deduplicated meter readings. Missing readings count as 0."""
    deduped_df = readings.select(*keys, "hour_bucket", count_col).distinct()
    hourly_sums = hourly_totals(
        deduped_df,
        keys,
        "hour_bucket",
        coalesce(F.sum(count_col), lit(0)).alias("volume"),
    )
    return fill_gaps(hourly_sums, keys).drop("is_filled")


def volume_summary(
    df: DataFrame, keys: Sequence[str], ts_col: str, total_volume: Column
) -> DataFrame:
    """Return each series' ``first_hour``, ``last_hour``, ``n_hours`` and ``mean_volume``, including empty hours.

    ``total_volume`` is the aggregate expression for a series' total. The hour count is derived from the time span, so
    this works on raw transactions as well as on a series table.
    """
    n_hours = epoch_hour(F.max(ts_col)) - epoch_hour(F.min(ts_col)) + 1
    return df.groupBy(*keys).agg(
        truncate_to_hour(F.min(ts_col)).alias("first_hour"),
        truncate_to_hour(F.max(ts_col)).alias("last_hour"),
        n_hours.alias("n_hours"),
        (total_volume / n_hours).alias("mean_volume"),
    )


def with_holdout(
    series: DataFrame, keys: Sequence[str] = (), holdout: int = HOLDOUT_HOURS
) -> DataFrame:
    """Add a 1-based ``hour_no``, ``n_hours``, and ``split``: 'test' for the last ``holdout`` hours, else 'train'.

    ``step`` numbers each series' holdout hours from 1; it is 0 for the last training hour and negative before that.
    """
    if keys:
        first_hour, last_hour = (
            bound.over(full_series_window(keys)) for bound in _hour_bounds()
        )
    else:
        first_hour, last_hour = (
            lit(bound).cast("long") for bound in series.agg(*_hour_bounds()).first()
        )
    hour = epoch_hour("hour_bucket")
    index_exprs = {
        "hour_no": hour - first_hour + 1,
        "n_hours": last_hour - first_hour + 1,
        "step": hour - last_hour + holdout,
    }
    indexed_df = series.withColumns(
        {name: expr.cast("int") for name, expr in index_exprs.items()}
    )
    return indexed_df.withColumn(
        "split", when(col("step") > 0, "test").otherwise("train")
    )


def with_report_window_flags(
    split_series: DataFrame,
    head_hours: int = HEAD_HOURS,
    context_hours: int = CONTEXT_HOURS,
) -> DataFrame:
    """Flag the hours shown in reports: ``in_head`` at the series' start, ``in_context`` just before the holdout."""
    return split_series.withColumns(
        {
            "in_head": as_flag(col("hour_no") <= head_hours),
            "in_context": as_flag(col("step").between(1 - context_hours, 0)),
        }
    )


def with_differences(
    series: DataFrame, keys: Sequence[str] = (), lags: int = 2
) -> DataFrame:
    """Add the first difference of volume as ``diff``, and its lags ``diff_lag1``, ``diff_lag2`` and so on."""
    window = ordered_series_window(keys)
    return series.withColumn(
        "diff", col("volume") - F.lag("volume").over(window)
    ).select(
        "*",
        *(
            F.lag("diff", lag).over(window).alias(f"diff_lag{lag}")
            for lag in range(1, lags + 1)
        ),
    )


def pack_series(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pack each series into one ``(keys..., first_hour, volumes)`` row for model input. A year of data takes 70 kB."""
    sorted_points = sort_array(collect_list(struct("hour_bucket", "volume")))
    packed_df = series.groupBy(*keys).agg(
        F.min("hour_bucket").alias("first_hour"),
        sorted_points["volume"].alias("volumes"),
    )
    return packed_df.where(col("first_hour").isNotNull())
